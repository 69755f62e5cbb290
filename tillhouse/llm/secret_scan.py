"""Scan full texts for credentials in a single pass with no shuffle.

An Aho-Corasick automaton finds the keywords of all rules at once. A rule's regex is evaluated only where
one of its keywords starts, and a match is reported only if its embedded checksum, if any, is valid.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    concat,
    greatest,
    lit,
    struct,
    substr,
    substring,
    when,
)

from tillhouse.llm.checksums import has_crc32_suffix, is_base58check, is_bech32
from tillhouse.llm.rows import make_arrow_udf, text_or_empty, utf8


class Rule(NamedTuple):
    """A detection rule for one kind of ASCII secret.

    Args:
        pattern: regex matched from the start of a keyword. The secret is its first group, or else the full match.
        keywords: lowercase prefixes. Every match must start with one of them, ignoring case.
        min_length: minimum secret length. Shorter secrets are discarded, but their match still consumes the text.
        checksum: optional validator. Secrets that fail it are discarded in the same way.
        alphabet: character set of a secret with no keyword. A run of `min_length` such characters acts as a keyword.
        whole_match: report the span of the full match, such as the name before a value, instead of only the secret.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None
    alphabet: str = ""
    whole_match: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]+", ("akia",), min_length=20),
    Rule("hex", "[0-9a-f]+", min_length=24, alphabet="0123456789abcdef"),
)
# The published formats of some widely used credentials.
FORMAT_RULES = (
    Rule(
        "github",
        r"gh[pousr]_[A-Za-z0-9]{36}",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        checksum=has_crc32_suffix,
    ),
    Rule("npm", r"npm_[A-Za-z0-9]{36}", ("npm_",), checksum=has_crc32_suffix),
    Rule(
        "age",
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}",
        ("age-secret-key-1",),
        checksum=is_bech32,
    ),
    Rule(
        "wallet",
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}",
        ("xprv", "yprv", "zprv"),
        checksum=is_base58check,
    ),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]{40,}+-----END [A-Z ]{0,20}PRIVATE KEY-----",
        ("-----begin ",),
    ),
)
RULES = BASE_RULES + FORMAT_RULES


class SecretScanner:
    """A compiled rule set. Calling it on a text returns (kind, start, end) tuples sorted by start, then rule order."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._keywords = ahocorasick.Automaton()
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._keywords.add_word(
                    keyword,
                    (*self._keywords.get(keyword, ()), (len(keyword), rule_idx)),
                )
        self._keywords.make_automaton()
        self._runs = [
            (
                rule_idx,
                bytes(chr(code) in rule.alphabet for code in range(256)),
                b"\1" * rule.min_length,
            )
            for rule_idx, rule in enumerate(rules)
            if rule.alphabet
        ]

    def __call__(self, text: str) -> list[tuple[str, int, int]]:
        findings = []
        last_match_end = [0] * len(self._rules)
        for start, rule_idx in sorted(self._hits(text)):
            match = start >= last_match_end[rule_idx] and self._patterns[
                rule_idx
            ].match(text, start)
            if not match:
                continue
            last_match_end[rule_idx] = match.end()
            rule = self._rules[rule_idx]
            group = min(match.re.groups, 1)
            if len(match[group]) >= rule.min_length and (
                rule.checksum is None or rule.checksum(match[group])
            ):
                span_group = 0 if rule.whole_match else group
                findings.append(
                    (match.start(span_group), rule_idx, match.end(span_group))
                )
        return [
            (self._rules[rule_idx].kind, start, end)
            for start, rule_idx, end in sorted(findings)
        ]

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start offset and rule index of each candidate match."""
        ascii_bytes = text.encode("ascii", "replace")
        if len(self._keywords):
            for last_idx, keywords in self._keywords.iter(ascii_bytes.lower().decode()):
                yield from (
                    (last_idx + 1 - length, rule_idx) for length, rule_idx in keywords
                )
        for rule_idx, alphabet_table, min_run in self._runs:
            mask = ascii_bytes.translate(alphabet_table) + b"\0"
            end = 0
            while (start := mask.find(min_run, end)) >= 0:
                yield start, rule_idx
                end = mask.index(b"\0", start)


def find_secret_spans(
    text: Column | str = "text", rules: Sequence[Rule] = RULES
) -> Column:
    """Return the secrets in a text as an array of (`kind`, `start`, `end`) structs.

    Offsets are zero-based code points and `end` is exclusive. Each kind yields its leftmost non-overlapping matches;
    matches of different kinds may overlap. Spans are sorted by start, with ties broken by the order of `rules`.
    Null or empty text produces an empty array.
    """

    def make_scanner() -> Callable[[bytes], list]:
        scanner = SecretScanner(rules)
        return lambda data: scanner(data.decode(errors="replace"))

    return make_arrow_udf(
        make_scanner, "array<struct<kind: string, start: long, end: long>>"
    )(utf8(text))


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a `secrets` column with the result of `find_secret_spans` on each row's full, untruncated text.

    An existing column of that name is overwritten. Other columns, nulls and duplicate rows are preserved.
    Empty input produces empty output.
    """
    return docs.withColumn("secrets", find_secret_spans("text", rules))


def redact_secrets(
    text: Column | str = "text",
    secrets: Column | str = "secrets",
    mask: str = "[SECRET]",
) -> Column:
    """Replace each secret span in the text with `mask`, merging overlapping spans. Null text stays null."""
    full_text = text_or_empty(text)

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring(
            full_text,
            (acc["end"] + 1).cast("int"),
            (span["start"] - acc["end"]).cast("int"),
        )
        segment = when(span["start"] >= acc["end"], concat(gap, lit(mask))).otherwise(
            ""
        )
        return struct(
            concat(acc["text"], segment).alias("text"),
            greatest(acc["end"], span["end"]).alias("end"),
        )

    def append_tail(acc: Column) -> Column:
        return concat(acc["text"], substr(text, (acc["end"] + 1).cast("int")))

    return aggregate(
        secrets,
        struct(lit("").alias("text"), lit(0).cast("long").alias("end")),
        redact_span,
        append_tail,
    )
