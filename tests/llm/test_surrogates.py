"""All names, addresses, numbers and credentials in these tests are synthetic."""

import re

import pytest

from duewatch.llm.corpus import read_corpus
from duewatch.llm.entities import GIVEN_NAMES
from duewatch.llm.queries import surrogate_texts
from duewatch.llm.surrogates import assign_surrogates, replace_personal_data
from duewatch.sources.tables import from_rows
from tests.llm.support import documents, get_executed_plan, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

KEY = b"made-up key"
FORMATS = {
    "Jo.Doe7@mail.example.org": r"[A-Z][a-z]\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.org",
    "иван@почта.рф": r"[а-я]{4}@[а-я]{5}\.рф",
    "+1 (202) 555-0143": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "202.555.0143": r"\d{3}\.\d{3}\.\d{4}",
    "+49 30 5550 1234": r"\+49 \d\d \d{4} \d{4}",
    "192.0.2.17": r"(1\d\d|2[0-4]\d|25[0-4])\.\d\.\d\.\d\d",
    "2001:db8::7a": r"[0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{2}",
    "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}",
    "4111111111111111": r"4\d{15}",
    "000-12-3456": r"\d{3}-\d\d-\d{4}",
    "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
    'token = "00ff00ff00ff00ff"': r'token = "[0-9a-f]{16}"',
}


def pseudonymize_texts(spark, texts, key=KEY):
    return [
        text
        for _, text in collect_sorted_rows(
            replace_personal_data(documents(spark, list(enumerate(texts))), key),
            "doc_id",
            "text",
        )
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_surrogates_are_consistent_with_valid_format_and_check_digits(spark):
    long_text = generate_text(1, 100_000)
    *individual_results, combined_result, long_result = pseudonymize_texts(
        spark, [*FORMATS, " ".join(FORMATS), f"{long_text} JO.DOE7@MAIL.EXAMPLE.ORG."]
    )
    surrogates = dict(zip(FORMATS, individual_results, strict=True))
    for original, pattern in FORMATS.items():
        assert surrogates[original] != original and re.fullmatch(
            pattern, surrogates[original]
        )
    assert (
        combined_result == " ".join(individual_results)
        and long_result == f"{long_text} {individual_results[0].upper()}."
    )
    assert re.sub(r"\D", "", surrogates["+1 (202) 555-0143"]) == "1" + surrogates[
        "202.555.0143"
    ].replace(".", "")

    card = surrogates["4111111111111111"]
    iban = surrogates["DE89 3704 0044 0532 0130 00"].replace(" ", "")
    assert card == surrogates["4111 1111 1111 1111"].replace(" ", "")
    assert (
        sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(card))
        )
        % 10
        == 0
    )
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Anna Keller met John Keller, and Anna told KELLER so.",
        "Ask Dr. Keller.",
        "Ольга Петрова",
        "Keller, Anna",
    ]
    coreference_text, titled_text, russian_text, unmatched_text = pseudonymize_texts(
        spark, texts
    )
    female_name, surname, male_name, uppercase_surname = re.fullmatch(
        r"(\w+) (\w+) met (\w+) \2, and \1 told (\w+) so\.", coreference_text
    ).groups()
    assert (
        female_name.lower() in set(GIVEN_NAMES["latin", "female"]) - {"anna"}
        and female_name.istitle()
    )
    assert male_name.lower() in set(GIVEN_NAMES["latin", "male"]) - {"john"}
    assert (
        surname != "Keller"
        and uppercase_surname == surname.upper()
        and titled_text == f"Ask Dr. {surname}."
    )
    given_name, family_name = russian_text.split()
    assert given_name.lower() in set(GIVEN_NAMES["cyrillic", "female"]) - {"ольга"}
    assert (
        family_name != "Петрова"
        and re.fullmatch("[А-Я][а-я]{3}ова", family_name)
        and unmatched_text == texts[-1]
    )


def test_replaces_every_word_of_long_name(spark):
    patterns = {
        "Dr. Aisha Okafor came. Then Okafor left.": r"Dr\. \w+ (\w+) came\. Then \1 left\.",
        "John Fitzgerald Marlowe, or MARLOWE": r"\w+ \w+ \w+, or [A-Z]+",
        "Ms Aisha N. K. O'Dowd-Okafor-Marlowe": r"Ms \w+ N\. K\. O'\w+-\w+-\w+",
        "Anna Marlowe Dr. Aisha Okafor": r"\w+ \w+ Dr\. \w+ \w+",
        "Mr " + "Aisha " * 5000 + "Okafor": r"Mr( \w+){5001}",
    }
    for text, pattern in zip(
        pseudonymize_texts(spark, list(patterns)), patterns.values(), strict=True
    ):
        assert re.fullmatch(pattern, text)
        assert not re.search(
            r"(?i)\b(aisha|okafor|john|fitzgerald|marlowe|dowd|anna)\b", text
        )


def test_fully_replaces_very_long_secret(spark):
    (text,) = pseudonymize_texts(spark, ["token=" + "Az1" * 100_000])
    assert (
        re.fullmatch(r"token=([AEIOU][b-z]\d){100000}", text) and "Az1" * 9 not in text
    )


def test_surrogates_are_deterministic_per_key(spark):
    first_run, second_run, other_key_run = (
        pseudonymize_texts(spark, ["a@example.org"], key)
        for key in (KEY, KEY, b"another")
    )
    assert first_run == second_run != other_key_run


def test_surrogates_avoid_collisions_in_small_value_space(spark):
    originals = [
        f"{consonant}{vowel}" for consonant in "bcdfghjklmnpqrstv" for vowel in "aeiou"
    ]
    entities_df = from_rows(
        spark, [("name", name) for name in originals], "kind string, entity string"
    )
    entities, surrogates = zip(
        *collect_sorted_rows(
            assign_surrogates(entities_df, KEY), "entity", "surrogate"
        ),
        strict=True,
    )
    assert list(entities) == originals and len(set(surrogates) - set(originals)) == len(
        originals
    )


def test_preserves_edge_case_rows_and_non_pii_numbers(spark):
    non_pii_text = "Version 1.2.3.4.5 of 2024-03-15 at 12:30:45 costs 3.14159265358979323; the secret: patience."
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, non_pii_text),
            (3, generate_text(1, 50)),
            (3, generate_text(1, 50)),
        ],
    )
    result = replace_personal_data(docs.withColumn("n_replaced", docs["doc"]), KEY)
    assert_same_rows(result.filter("n_replaced = 0").drop("n_replaced"), docs)
    duplicate_rows = collect_sorted_rows(
        replace_personal_data(documents(spark, [(None, "a@example.org")] * 2), KEY),
        "text",
        "n_replaced",
    )
    assert (
        duplicate_rows[0] == duplicate_rows[1] != ("a@example.org", 1)
        and duplicate_rows[0][1] == 1
    )
    assert replace_personal_data(documents(spark, []), KEY).isEmpty()


def test_replaces_all_pii_in_sample(spark, sample_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\d+\.\d+\.\d+\.\d+|\d{16}|\(\d{3}\) 555-\d{4}|[0-9a-f]{40}",
        re.IGNORECASE,
    )
    result = surrogate_texts(spark, sample_dir)
    original_texts = dict(
        collect_sorted_rows(
            read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    for doc_id, text in collect_sorted_rows(result, "doc_id", "text"):
        assert (text != original_texts[doc_id]) == bool(
            pii_pattern.search(original_texts[doc_id])
        )
        assert not any(
            value in text for value in pii_pattern.findall(original_texts[doc_id])
        )
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)
