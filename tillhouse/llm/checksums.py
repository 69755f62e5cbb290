"""Validation of the checksums embedded in credentials, used to rule out false-positive matches."""

import hashlib
import string
import zlib
from functools import reduce

# The alphabet of each encoding, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Generator coefficients for the Bech32 checksum (BIP 173).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def has_crc32_suffix(token: str) -> bool:
    """Check that the last six characters of `prefix_body` are the Base62-encoded CRC-32 of the rest of the body."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def is_base58check(token: str) -> bool:
    """Check that the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    value = _decode_base_n(token, BASE58)
    n_leading_zeros = len(token) - len(token.lstrip(BASE58[0]))
    data = value.to_bytes(n_leading_zeros + (value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_bech32(token: str) -> bool:
    """Check that a `<prefix>1<data>` token has a valid Bech32 checksum."""
    prefix, _, data = token.lower().rpartition("1")
    expanded_prefix = [
        *(ord(char) >> 5 for char in prefix),
        0,
        *(ord(char) & 31 for char in prefix),
    ]
    checksum = 1
    for value in [*expanded_prefix, *map(BECH32.index, data)]:
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient if top_bits >> bit & 1 else 0
    return checksum == 1
