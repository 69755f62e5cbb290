"""All names, addresses and numbers in these tests are synthetic."""

import ipaddress
import re
from collections import Counter

import pytest

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    records,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import get_executed_plan
from tillhouse.llm import queries, rows
from tillhouse.llm.names import GIVEN_NAMES
from tillhouse.llm.surrogates import replace_personal_data

TEXTS = {
    "emails": "Write to Ann.Lee42@corp.example.org, ANN.LEE42@CORP.EXAMPLE.ORG!! or bob@corp.example.org.",
    "scripts": "иван.петров@почта.рф and éric.12@mail7.example.com",
    "phones": "+1 (017) 555-7713, 017-555-7713 and +1.017.555.7713; not +44 20 7946 0958",
    "cards": "4111 1111 1111 1111 = 4111111111111111, 9807915762804490, 378282246310005",
    "addresses": "97.51.17.173 +1 (555) 555-5657 10.0.0.1. 2001:db8::8a2e:370:7334",
    "accounts": "DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432; SSN 078-05-1120",
    "people": "John Smith met Dr. Maria O'Neill. Later Smith wrote to Maria, and Mrs Smith to John.",
    "again": "John Smith has bob@corp.example.org",
    "russian": "Иван Петров и Анна Петрова",
    "greek": "Ελένη Παπαδοπούλου",
    "clean": "Apache License, Version 2.0. The The 3.1415926535897932 1.2.3.4.5 2024-01-15 1700000000000 std::dec a@b",
    "long": f"{prose(40_000, 0)} last.one@example.com",
}


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    )


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def collect_pseudonymized(spark, texts, key="one"):
    result_df = replace_personal_data(
        documents(spark, list(enumerate(texts))), key, report="found"
    )
    return sorted(records(result_df), key=lambda row: row["doc_id"])


@pytest.fixture(scope="module")
def results(spark):
    return dict(zip(TEXTS, collect_pseudonymized(spark, TEXTS.values())))


@pytest.fixture(scope="module")
def made(results):
    return {
        name: [mention["surrogate"] for mention in row["found"]]
        for name, row in results.items()
    }


def test_detects_all_pii_types_without_false_positives(results):
    assert {
        name: " ".join(mention["kind"] for mention in row["found"])
        for name, row in results.items()
    } == {
        "emails": "email email email",
        "scripts": "email email",
        "phones": "phone phone phone phone",
        "cards": "card card card card",
        "addresses": "ipv4 phone ipv4 ipv6",
        "accounts": "iban iban ssn",
        "people": "given_name surname given_name surname surname given_name surname given_name",
        "again": "given_name surname email",
        "russian": "given_name surname given_name surname",
        "greek": "given_name surname",
        "clean": "",
        "long": "email",
    }
    assert results["clean"]["text"] == TEXTS["clean"]
    assert results["long"]["text"][:-20] == TEXTS["long"][:-20]


@pytest.mark.parametrize(
    "name", ["emails", "scripts", "phones", "cards", "addresses", "accounts", "long"]
)
def test_surrogates_preserve_format_and_differ_from_originals(results, made, name):
    assert shape(results[name]["text"]) == shape(TEXTS[name])
    assert all(
        surrogate in results[name]["text"] and surrogate not in TEXTS[name]
        for surrogate in made[name]
    )


def test_surrogates_are_consistent_across_formats_and_documents(made):
    assert made["emails"][0].upper() == made["emails"][1]
    assert (
        made["emails"][0].partition("@")[2]
        == made["emails"][2].partition("@")[2]
        != "corp.example.org"
    )
    assert len({re.sub(r"\D", "", phone)[-10:] for phone in made["phones"][:3]}) == 1
    assert made["phones"][0].startswith("+1 (") and made["phones"][3].startswith("+44 ")
    assert made["cards"][0].replace(" ", "") == made["cards"][1]
    john, smith, maria, _, *later_mentions = made["people"]
    assert later_mentions == [smith, maria, smith, john]
    assert made["again"] == [john, smith, made["emails"][2]]


def test_surrogates_pass_card_ip_and_iban_validation(made):
    assert all(map(passes_luhn, made["cards"])) and [
        card[0] for card in made["cards"]
    ] == list("4493")
    assert [ipaddress.ip_address(made["addresses"][i]).version for i in (0, 2, 3)] == [
        4,
        4,
        6,
    ]
    for iban in (account.replace(" ", "") for account in made["accounts"][:2]):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )


def test_name_surrogates_preserve_gender_and_script(results, made):
    def get_name_group(name):
        return next(
            group
            for group, names in GIVEN_NAMES.items()
            if name.lower() in names.split()
        )

    assert not re.search("John|Smith|Maria|Neill", results["people"]["text"])
    assert [get_name_group(made["people"][i]) for i in (0, 2)] == [
        ("latin", "male"),
        ("latin", "female"),
    ]
    male_name, male_surname, female_name, female_surname = made["russian"]
    assert [get_name_group(male_name), get_name_group(female_name)] == [
        ("cyrillic", "male"),
        ("cyrillic", "female"),
    ]
    assert (
        re.fullmatch("[А-Я][а-я]+ов [А-Я][а-я]+ова", f"{male_surname} {female_surname}")
        and male_surname != "Петров"
    )
    assert get_name_group(made["greek"][0]) == ("greek", "female") and re.fullmatch(
        "[Α-Ω][α-ω]+ου", made["greek"][1]
    )
    assert re.fullmatch(r"[а-я.]+@[а-я]+\.рф", made["scripts"][0])


def test_replaces_all_parts_of_names_and_addresses(spark):
    word = "[A-Z][a-z]+"
    expected = {
        "Mrs Ingrid Larsen came. Larsen left.": rf"Mrs {word} ({word}) came\. \1 left\.",
        "Maria García López and John F. van Berg": rf"{word} {word} {word} and {word} F\. van {word}",
        "Hello, my name is Kwame Osei. Ask Osei.": rf"Hello, my name is {word} ({word})\. Ask \1\.",
        "LAST NAME: Nagy": rf"LAST NAME: {word}",
        "It's 'sean.o'brien@example.com'": r"It's '[a-z]{4}\.[a-z]'[a-z]{5}@[a-z]{7}\.com'",
        "From 221 Old Baker Street to 9 Elm Rd.": rf"From [1-9]\d\d {word} {word} Street to [1-9] {word} Rd\.",
        "+44 20 7946 0958, at home 020 7946 0958": r"\+44 (\d\d \d{4} \d{4}), at home 0\1",
        "+33 1 99 00 12 34, at home 01 99 00 12 34": r"\+33 (\d(?: \d\d){4}), at home 0\1",
    }
    pii_pattern = "Ingrid|Larsen|Maria|García|López|John|Berg|Kwame|Osei|Nagy|sean|brien|221|Baker|Elm|7946|99 00"
    for pattern, row in zip(
        expected.values(), collect_pseudonymized(spark, expected), strict=True
    ):
        assert re.fullmatch(pattern, row["text"]) and not re.search(
            pii_pattern, row["text"]
        )


def test_text_resembling_pii_is_unchanged(spark):
    texts = [
        "The enemy name is Legion",
        "My name is not known",
        "01 02 03 04 05 06 07",
        "12 Angry Streets",
        "A Road",
    ]
    assert [row["text"] for row in collect_pseudonymized(spark, texts)] == texts


def test_different_keys_produce_different_surrogates(spark, results):
    assert (
        collect_pseudonymized(spark, [TEXTS["cards"]], "two")[0]["text"]
        != results["cards"]["text"]
    )


def test_surrogates_do_not_collide_in_small_value_space(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", -1)
    originals = [
        ".".join(str(number)) for number in range(1111, 1800) if "0" not in str(number)
    ]
    *pair_rows, combined_row = collect_pseudonymized(
        spark,
        [*(f"{address} {originals[0]}" for address in originals), " ".join(originals)],
    )
    surrogates = combined_row["text"].split()
    assert len(set(surrogates)) == len(originals) and not set(surrogates) & set(
        originals
    )
    assert [row["text"] for row in pair_rows] == [
        f"{surrogate} {surrogates[0]}" for surrogate in surrogates
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark, results):
    card_rows = [(None, TEXTS["cards"], None)] * 2
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + card_rows),
        "raised",
        "pattern",
        "swaps",
        "kind",
        "value",
    )
    actual = Counter(
        tuple(row.values()) for row in records(replace_personal_data(docs_df, "one"))
    )
    replacements = {TEXTS["cards"]: results["cards"]["text"]}
    assert actual == Counter(
        tuple(replacements.get(value, value) for value in row.values())
        for row in records(docs_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_pseudonymized(spark, []) == []


def test_query_replaces_sample_pii_without_python_udfs(spark, medium_dir):
    result_df = queries.personal_data_surrogates(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    rows_by_id = {row["doc_id"]: row for row in records(result_df)}
    for original in read_sample_table(medium_dir, "documents"):
        values, row = (
            pii_pattern.findall(original["text"]),
            rows_by_id[original["doc_id"]],
        )
        assert row["n_replaced"] == len(values) and not any(
            value in row["text"] for value in values
        )
        assert pii_pattern.split(row["text"]) == pii_pattern.split(original["text"])
    assert sum(row["n_replaced"] for row in rows_by_id.values()) > 20
