"""PII entity types: detection patterns, normalization and surrogate generation.

Everything here builds column expressions. A mention's *value* is its normalized form, such as a number without
separators. A surrogate is generated for the value and then formatted to match each mention.
"""

import hashlib
import operator
import string
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    substring,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.names import (
    ALPHABETS,
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    INTRODUCTIONS,
    PARTICLES,
    STREET_TYPES,
    TITLES,
)
from tillhouse.llm.rows import bind_once

# A number must not be part of a word or of a longer dotted number.
_BEFORE = r"(?<![0-9A-Za-z])(?<!\d\.)"
_AFTER = r"(?![0-9A-Za-z]|\.\d)"
_LETTER = r"A-Za-zÀ-ÖØ-öø-ɏΆ-ώЀ-ӿ"
_MAILBOX = rf"[{_LETTER}0-9._%+-]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
_NAME_PATTERN = r"\p{Lu}\p{Ll}++(?:[-'’]?\p{Lu}\p{Ll}++)?+|\p{Lu}['’]\p{Lu}\p{Ll}++"
_NEVER_MATCH = r"\A(?!)"
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]


class KeyedRandom(NamedTuple):
    """Keyed pseudorandom generator for one surrogate attempt. `growth` controls how much longer the result may be."""

    key: str
    seed: Column
    growth: Column

    def below(self, n: Column | int, index: Column | int) -> Column:
        return pmod(xxhash64(self.seed, lit(index)), lit(n)).cast("int")


class EntityType(NamedTuple):
    """A PII type's detection pattern and surrogate rules.

    `value` normalizes a mention, returning null if check digit validation fails.
    `make` generates a surrogate, and `dress` formats it to match the mention.
    """

    name: str
    pattern: str
    value: Callable[[Column], Column]
    make: Callable[[Column, KeyedRandom], Column]
    dress: Callable[[Column, Column], Column]


def _split_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _constant_map(entries: dict[str, str]) -> Column:
    return str_to_map(lit(",".join(f"{key}:{value}" for key, value in entries.items())))


def _scramble(text: Column, rng: KeyedRandom, alphabets: tuple = ALPHABETS) -> Column:
    """Randomize each character within its alphabet. Unlisted letters become Latin; punctuation is preserved."""
    alphabet_by_char = _constant_map(
        {char: charset for charset, extras in alphabets for char in charset + extras}
    )

    def replace_char(char: Column, index: Column) -> Column:
        fallback = when(char.rlike(r"\p{L}"), string.ascii_lowercase).otherwise(char)
        alphabet = coalesce(try_element_at(alphabet_by_char, char), fallback)
        return bind_once(
            alphabet,
            lambda charset: substring(
                charset, rng.below(length(charset), index) + 1, 1
            ),
        )

    return array_join(transform(_split_chars(text), replace_char), "")


def _pad_by_growth(text: Column, padding: str, rng: KeyedRandom) -> Column:
    return concat(text, repeat(lit(padding), rng.growth))


def _match_case(mention: Column, surrogate: Column) -> Column:
    def copy_case(new_char: Column, old_char: Column) -> Column:
        return when(old_char != lower(old_char), upper(new_char)).otherwise(new_char)

    return array_join(
        zip_with(_split_chars(surrogate), _split_chars(mention), copy_case), ""
    )


def _match_layout(
    mention: Column, surrogate: Column, normalize: Callable[[Column], Column]
) -> Column:
    """Replace the value at the end of the mention with the surrogate, preserving separators and any prefix."""
    value_length = length(normalize(mention))

    def replace_char(char: Column, index: Column) -> Column:
        position = value_length - length(_strip_separators(substr(mention, index + 2)))
        return when(
            char.rlike("[0-9A-Z]") & (position > 0), substring(surrogate, position, 1)
        ).otherwise(char)

    return concat(
        array_join(transform(_split_chars(mention), replace_char), ""),
        substr(surrogate, value_length + 1),
    )


def _strip_separators(mention: Column) -> Column:
    return regexp_replace(mention, "[^0-9A-Z]", "")


def _make_numeric_entity_type(
    name: str, pattern: str, normalize: Callable, generate: Callable
) -> EntityType:
    """Create an entity type whose mentions may use different separators for the same value."""
    return EntityType(
        name,
        f"{_BEFORE}(?:{pattern}){_AFTER}",
        normalize,
        generate,
        lambda old, new: _match_layout(old, new, normalize),
    )


def _make_email(address: Column, rng: KeyedRandom) -> Column:
    """Generate a surrogate email address, mapping each domain consistently and preserving the top-level domain."""
    mailbox, domain, tld = (
        regexp_extract(address, r"(.*)@(.*)(\..*)", group) for group in (1, 2, 3)
    )
    domain_rng = rng._replace(seed=sha2(concat(lit(rng.key), domain), 256))
    return concat(
        _scramble(_pad_by_growth(mailbox, "0", rng), rng),
        lit("@"),
        _scramble(domain, domain_rng),
        tld,
    )


def _make_ipv4(address: Column, rng: KeyedRandom) -> Column:
    """Generate a surrogate IPv4 address with the same octet lengths, unless those are running out (`growth` > 0)."""

    def replace_octet(octet: Column, index: Column) -> Column:
        return (
            when(rng.growth > 0, rng.below(256, index))
            .when(length(octet) == 1, 1 + rng.below(9, index))
            .when(length(octet) == 2, 10 + rng.below(90, index))
            .otherwise(100 + rng.below(155, index))
        )

    return array_join(
        transform(split(address, r"\."), replace_octet).cast("array<string>"), "."
    )


def _make_ipv6(address: Column, rng: KeyedRandom) -> Column:
    return _scramble(address, rng, (("0123456789", ""), ("abcdef", "")))


def _luhn_check_digit(digits: Column) -> Column:
    """Compute the Luhn check digit to append to `digits`."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(_split_chars(reverse(digits)), weight_digit)
    return pmod(-aggregate(terms, lit(0), lambda acc, x: acc + x), lit(10)).cast(
        "string"
    )


def _parse_card(mention: Column) -> Column:
    """Normalize a card number to its digits, or null if it is invalid.

    Any 16-digit number is accepted, to allow for typos. Other lengths must start with a card network's
    leading digit and pass the Luhn check.
    """
    digits = _strip_separators(mention)
    is_valid = digits.rlike("^[3-6]") & digits.endswith(
        _luhn_check_digit(left(digits, length(digits) - 1))
    )
    return when((length(digits) == 16) | is_valid, digits)


def _make_card(digits: Column, rng: KeyedRandom) -> Column:
    body = concat(
        left(digits, lit(1)), _scramble(substring(digits, 2, length(digits) - 2), rng)
    )
    return bind_once(body, lambda payload: concat(payload, _luhn_check_digit(payload)))


def _with_iban_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        _split_chars(concat(account, country, lit("00"))), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _parse_iban(mention: Column) -> Column:
    iban = _strip_separators(mention)
    return when(
        iban == _with_iban_check_digits(left(iban, lit(2)), substr(iban, lit(5))), iban
    )


def _make_iban(iban: Column, rng: KeyedRandom) -> Column:
    account = upper(_scramble(lower(substr(iban, lit(5))), rng))
    return bind_once(
        account, lambda bban: _with_iban_check_digits(left(iban, lit(2)), bban)
    )


def _parse_phone(mention: Column) -> Column:
    """Normalize a phone number to at most its last ten digits, dropping the country code and trunk prefix 0."""
    national = regexp_replace(
        _strip_separators(regexp_replace(mention, r"^\+\d{1,3}(?!\d)", "")), "^0", ""
    )
    return right(national, lit(10))


def _make_digits(digits: Column, rng: KeyedRandom) -> Column:
    """Generate surrogate digits starting with 2 to 8, which is valid for both phone numbers and SSNs."""
    suffix = _scramble(_pad_by_growth(substr(digits, lit(2)), "0", rng), rng)
    return concat((2 + rng.below(7, -1)).cast("string"), suffix)


def _make_street(address: Column, rng: KeyedRandom) -> Column:
    """Generate a surrogate house number and street name, preserving the street type."""
    number, name, street_type = (
        regexp_extract(address, r"(\d+)(.* )(.*)", group) for group in (1, 2, 3)
    )
    return concat(_make_digits(number, rng), _scramble(name, rng), street_type)


def _make_given_name(name: Column, rng: KeyedRandom) -> Column:
    """Map a given name to another of the same script and gender, using a keyed cyclic permutation."""
    replacements = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.split(),
            key=lambda candidate: hashlib.sha256(
                f"{rng.key}{candidate}".encode()
            ).digest(),
        )
        replacements |= zip(cycle, cycle[1:] + cycle[:1])
    return try_element_at(_constant_map(replacements), name)


def _make_surname(name: Column, rng: KeyedRandom) -> Column:
    stem, ending = (
        regexp_extract(name, f"^(..+?)({'|'.join(GENDERED_ENDINGS)})?$", group)
        for group in (1, 2)
    )
    return concat(_scramble(_pad_by_growth(stem, "ab", rng), rng), ending)


EMAIL = EntityType(
    "email",
    rf"(?<!{_MAILBOX}){_MAILBOX}++(?:(?<=[A-Za-z])'{_MAILBOX}++)?+"
    rf"@(?:[{_LETTER}0-9-]{{1,63}}+\.){{1,8}}[{_LETTER}]{{2,24}}",
    lower,
    _make_email,
    _match_case,
)
# Mentions of these types have a digit within their first four characters.
NUMERIC_ENTITY_TYPES = (
    EntityType(
        "ipv4",
        rf"{_BEFORE}{_OCTET}(?:\.{_OCTET}){{3}}{_AFTER}",
        lower,
        _make_ipv4,
        lambda _, new: new,
    ),
    EntityType(
        "ipv6",
        rf"(?<![0-9A-Za-z:])[0-9A-Fa-f]{{4}}:(?:(?:{_HEXTET}:){{6}}|(?:{_HEXTET}:){{1,5}}:(?:{_HEXTET}:){{0,4}})"
        rf"{_HEXTET}(?![0-9A-Za-z])",
        lower,
        _make_ipv6,
        _match_case,
    ),
    _make_numeric_entity_type(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?<=\d)",
        _parse_iban,
        _make_iban,
    ),
    _make_numeric_entity_type(
        "card",
        r"\d{13,19}+|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _parse_card,
        _make_card,
    ),
    _make_numeric_entity_type(
        "ssn", r"\d{3}-\d\d-\d{4}", _strip_separators, _make_digits
    ),
    _make_numeric_entity_type(
        "phone",
        r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,10}"
        r"|(?<!\d )0[1-9](?:\d[ -]\d{4}[ -]\d{4}|\d\d[ -]\d{3}[ -]\d{4}|(?:[ .]\d\d){4})(?! \d)",
        _parse_phone,
        _make_digits,
    ),
    EntityType(
        "street",
        rf"{_BEFORE}\d{{1,5}}+ (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}(?:{'|'.join(STREET_TYPES)})(?!\p{{L}})",
        lower,
        _make_street,
        lambda _, new: initcap(new),
    ),
)
GIVEN_NAME = EntityType(
    "given_name",
    "|".join(map(str.capitalize, _ALL_GIVEN_NAMES)),
    lower,
    _make_given_name,
    _match_case,
)
SURNAME = EntityType("surname", _NAME_PATTERN, lower, _make_surname, _match_case)
# In priority order: if several patterns match at the same position, the first takes precedence.
ENTITY_TYPES = (EMAIL, *NUMERIC_ENTITY_TYPES, GIVEN_NAME, SURNAME)


def is_given_name(value: Column) -> Column:
    return value.rlike(f"^(?:{'|'.join(_ALL_GIVEN_NAMES)})$")


def build_mention_pattern(text: Column) -> Column:
    """Build a per-document regex that matches its PII mentions.

    A name is up to three capitalized words after a title, a known given name or a phrase such as "my name is".
    Each of its words is then matched throughout the document, so a later "Smith" is treated as in "John Smith".

    Entity types that fail a cheap pre-check are omitted, so most documents skip the search.
    """
    titles = "|".join(TITLES)
    given_names = GIVEN_NAME.pattern
    infix = rf"(?:\p{{Lu}}\. |(?:{'|'.join(PARTICLES)}) ){{0,2}}"
    prefix = rf"(?=\p{{Lu}}\p{{Ll}}++\.? {infix}\p{{Lu}})(?:(?:{titles})\.? |(?:{given_names}) ){{1,4}}"
    after_introduction = (
        rf"(?<=[\p{{L}}:] )(?<=(?<!\p{{L}})(?iu:{'|'.join(INTRODUCTIONS)}) )"
    )
    name_part = rf"{infix}(?:{_NAME_PATTERN})(?!\p{{L}})"
    full_name = rf"(?:{prefix}|{after_introduction}){name_part}(?: {name_part}){{0,2}}"
    # Matching a capital letter before running the lookarounds is much faster than trying them at every position.
    anchored_name = rf"[^\x00-@\[-\x7f](?<!\p{{L}}.)(?<=(?=({full_name})).)"
    matched_names = array_join(regexp_extract_all(text, lit(anchored_name), 1), " ")
    name_tokens = array_except(
        regexp_extract_all(matched_names, lit(_NAME_PATTERN), 0), lit(list(TITLES))
    )

    def build_alternation(tokens: Column) -> Column:
        longest_first = array_join(sort_array(tokens, asc=False), "|")
        return when(
            size(tokens) > 0,
            format_string(r"(?=\p{Lu})(?<!\p{L})(?:%s)(?!\p{L})", longest_first),
        )

    numeric_pattern = rf"(?=[(+A-Za-f]{{0,3}}+\d)(?:{'|'.join(entity.pattern for entity in NUMERIC_ENTITY_TYPES)})"
    has_digit = reduce(operator.or_, map(text.contains, string.digits))
    patterns = (
        when(text.contains("@"), EMAIL.pattern),
        when(has_digit, numeric_pattern),
        bind_once(name_tokens, build_alternation),
    )
    return concat_ws("|", lit(_NEVER_MATCH), *patterns)


def parse_entity(mention: Column) -> Column:
    """Parse a mention into a struct of its entity type (`kind`) and normalized `value`."""
    return coalesce(
        *(
            when(
                mention.rlike(rf"\A(?:{entity.pattern})\z"),
                struct(
                    lit(entity.name).alias("kind"), entity.value(mention).alias("value")
                ),
            )
            for entity in ENTITY_TYPES
        )
    )


def generate_surrogate(
    kind: Column, value: Column, key: str, attempt: Column, growth: Column
) -> Column:
    """Generate a value's surrogate for the given attempt. Without the key it is indistinguishable from a random one."""

    def generate(seed: Column) -> Column:
        return coalesce(
            *(
                when(
                    kind == entity.name,
                    entity.make(value, KeyedRandom(key, seed, growth)),
                )
                for entity in ENTITY_TYPES
            )
        )

    return bind_once(
        sha2(concat_ws(":", lit(key), attempt.cast("string"), kind, value), 256),
        generate,
    )


def format_surrogate(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Format a surrogate to match the case and separators of the original mention."""
    return coalesce(
        *(
            when(kind == entity.name, entity.dress(mention, surrogate))
            for entity in ENTITY_TYPES
        )
    )
