"""PII types, with their detection patterns and format-preserving surrogate generators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from duewatch.functions.evaluation import with_value

# Each character is replaced from the same alphabet, which preserves the script and keeps words pronounceable.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
HEX = "0123456789abcdef"
SEPARATORS = " .()-"

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        alice ana anna barbara camille carmen catherine charlotte claire elena elizabeth emily emma francesca hannah
        helga isabel jane jennifer jessica julia karen laura linda lisa lucía margaret maria marie mary maría monika
        nancy nathalie olivia patricia petra priya sabine sarah sofia sophie susan ursula""".split(),
    (
        "latin",
        "male",
    ): """
        ahmed alejandro andreas andrew antonio bob carlos charles daniel david diego françois george hans jacques
        james javier john josé joseph juan jürgen klaus louis luis manuel marco matthew michael miguel paul pedro
        peter pierre rahul richard robert stefan steven thomas william wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
    ("greek", "female"): "αικατερίνη βασιλική ελένη μαρία σοφία".split(),
    ("greek", "male"): "γεώργιος γιώργος δημήτρης ιωάννης νίκος".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)
# Surname suffixes that indicate gender.
GENDER_SUFFIXES = "ова ева ина ская ов ев ин ский ος ου ης ας ska ski ová".split()

STARTS_WORD = r"(?<![\p{Lu}\p{Ll}0-9])"
ENDS_WORD = r"(?![\p{Lu}\p{Ll}0-9])"
NAME_WORD_PATTERN = r"(?:Ma?c)?\p{Lu}\p{Ll}+"
_TITLE = "|".join(TITLES)
_GIVEN = "|".join(name.title() for name in ALL_GIVEN_NAMES)
_NAME_PART_PATTERN = rf"(?:\p{{Lu}}\. )*+(?:O')?{NAME_WORD_PATTERN}{ENDS_WORD}"
# A name spans consecutive capitalised words, stopping at a title that starts the next name.
FULL_NAME_PATTERN = (
    rf"(?=\p{{Lu}}){STARTS_WORD}(?:(?:{_TITLE})\.? |(?:{_GIVEN})[ -]){{1,4}}"
    rf"{_NAME_PART_PATTERN}(?:[ -](?!(?:{_TITLE})\.? ){_NAME_PART_PATTERN})*+"
)

_EMAIL_CHARS = r"\p{Lu}\p{Ll}0-9"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9a-fA-F]{1,4}"
_SECRET_LABEL_PATTERN = (
    r"""(?i:api[_-]?key|access[_-]?key|secret|token|passw(?:or)?d)["']? ?[=:] ?(?:["']|(?=\S{0,64}\d))"""
    r"|AKIA(?=[0-9A-Z]{16})|(?:gh[opsu]_|sk-|xox[abp]-)(?=[\w-]{20})"
)

# Number of attempts that preserve the exact format. Later ones assume its value space is nearly exhausted and widen it.
EXACT_ATTEMPTS = 4


def scrambled(
    value: Column, seed: Column, attempt: int, alphabets: Sequence[str] = ALPHABETS
) -> Column:
    """Replace each letter and digit with a seeded random character from the same alphabet.

    Extra characters are prepended once `attempt` reaches `EXACT_ATTEMPTS`.
    """
    alphabets_col = F.lit(list(alphabets))

    def replace_char(char: Column, index: Column) -> Column:
        matched_alphabet = F.get(
            F.filter(alphabets_col, lambda alphabet: alphabet.contains(char)), 0
        )
        fallback_alphabet = (
            F.when(char.rlike(r"\p{IsCyrillic}"), ALPHABETS[5])
            .when(char.rlike(r"\p{IsGreek}"), ALPHABETS[8])
            .when(char.rlike(r"\p{L}"), ALPHABETS[2])
        )
        return with_value(
            F.coalesce(matched_alphabet, fallback_alphabet, char),
            lambda alphabet: F.substring(
                alphabet, _seeded_randint(seed, index, F.length(alphabet)) + 1, 1
            ),
        )

    padded = F.concat(
        F.repeat(F.substring(value, 1, 1), max(0, attempt - EXACT_ATTEMPTS + 1)), value
    )
    return F.array_join(F.transform(F.split(padded, ""), replace_char), "")


def _seeded_randint(seed: Column, index: Column, upper_bound: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, index), upper_bound).cast("int")


def _make_suffix_preserving_generator(
    suffix_pattern: str,
) -> Callable[[Column, Column, int], Column]:
    def generate(value: Column, seed: Column, attempt: int) -> Column:
        stem = F.regexp_replace(value, suffix_pattern, "")
        return F.concat(
            scrambled(stem, seed, attempt), F.regexp_extract(value, suffix_pattern, 0)
        )

    return generate


def _generate_hex_or_letters(value: Column, seed: Column, attempt: int) -> Column:
    hex_surrogate = scrambled(value, seed, attempt, [HEX])
    return F.when(value.rlike("^[0-9a-f:-]+$"), hex_surrogate).otherwise(
        scrambled(value, seed, attempt)
    )


def _generate_ipv4(value: Column, seed: Column, attempt: int) -> Column:
    def generate_octet(octet: Column, index: Column) -> Column:
        if attempt >= EXACT_ATTEMPTS:
            return _seeded_randint(seed, index, 256)
        low, range_size = (
            F.element_at(F.lit(lookup), F.length(octet))
            for lookup in ([1, 10, 100], [9, 90, 155])
        )
        return low + _seeded_randint(seed, index, range_size)

    return F.array_join(
        F.transform(F.split(value, r"\."), generate_octet).cast("array<string>"), "."
    )


def _luhn_sum(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
    terms = F.transform(
        reversed_digits,
        lambda digit, i: F.when(i % 2 == 1, F.get(doubled, digit)).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term)


def _generate_card_number(value: Column, seed: Column, attempt: int) -> Column:
    """Generate a card number with the same network digit and Luhn remainder, so valid numbers stay valid."""

    def append_check_digit(body: Column) -> Column:
        return F.concat(
            body,
            F.pmod(_luhn_sum(value) - _luhn_sum(F.concat(body, F.lit("0"))), 10).cast(
                "string"
            ),
        )

    middle = F.substring(value, 2, F.length(value) - 2)
    return with_value(
        F.concat(F.substring(value, 1, 1), scrambled(middle, seed, attempt)),
        append_check_digit,
    )


def _generate_iban(value: Column, seed: Column, attempt: int) -> Column:
    """Generate an IBAN with the same country code and valid check digits for the new account number."""
    country_code = F.substring(value, 1, 2)

    def update_mod97(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    def build_iban(account: Column) -> Column:
        remainder = F.aggregate(
            F.split(F.concat(account, country_code, F.lit("00")), ""),
            F.lit(0),
            update_mod97,
        )
        return F.concat(
            country_code, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    return with_value(scrambled(F.substr(value, F.lit(5)), seed, attempt), build_iban)


@dataclass(frozen=True)
class PiiKind:
    """Detection and replacement rules for one PII type.

    pattern: a regex that matches a full mention.
    generate: builds a surrogate for an entity from its value, a seed and the attempt number.
    label: a regex for the prefix of a mention that is left unchanged.
    is_grouped: whether `SEPARATORS` are only formatting and, like case, are ignored when comparing mentions.
    """

    name: str
    pattern: str
    generate: Callable[[Column, Column, int], Column] = scrambled
    label: str = ""
    is_grouped: bool = False


# In priority order: when several types match at the same position, the first takes precedence.
IDENTIFIER_KINDS = (
    PiiKind(
        "email",
        rf"[{_EMAIL_CHARS}][{_EMAIL_CHARS}._%+-]{{0,127}}+@(?:[{_EMAIL_CHARS}-]++\.){{1,8}}[\p{{Lu}}\p{{Ll}}]{{2,}}",
        _make_suffix_preserving_generator(r"\.[^.]+$"),
    ),
    PiiKind(
        "secret",
        rf"(?:{_SECRET_LABEL_PATTERN})[^\W_][\w+/.~-]{{6,}}[^\W_]",
        _generate_hex_or_letters,
        label=_SECRET_LABEL_PATTERN,
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?(?![A-Z]{4})[A-Z0-9]{4}){2,6}(?: ?\d{1,3})?",
        _generate_iban,
        is_grouped=True,
    ),
    PiiKind("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", _generate_ipv4),
    PiiKind(
        "ipv6",
        rf"[0-9a-fA-F]{{4}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})",
        _generate_hex_or_letters,
    ),
    PiiKind(
        "card",
        r"(?<!\d\.)(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        _generate_card_number,
        is_grouped=True,
    ),
    PiiKind("ssn", r"\d{3}-\d\d-\d{4}"),
    PiiKind(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,13}(?!\.\d)",
        label=r"\+(?:[17]|\d\d)",
        is_grouped=True,
    ),
)
# If a name word appears in a `FULL_NAME_PATTERN` match, every occurrence of it in that text counts as a mention.
NAME_KIND = PiiKind(
    "name",
    r"\p{L}+",
    _make_suffix_preserving_generator(rf"(?<=..)(?:{'|'.join(GENDER_SUFFIXES)})$"),
)
PII_KINDS = (*IDENTIFIER_KINDS, NAME_KIND)
