"""Language profiles: expected character class and common word frequencies in typical prose."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Each character is assigned to the first matching class, falling back to `symbol`.
CHARACTER_CLASSES = {
    "small_letter": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "space": r"\s\p{Z}",
    "capital": r"\p{Lu}\p{Lt}",
    "punctuation": r".,;:?'\"()\-–—‘’“”„«»¿…。、，",
    "digit": r"\p{N}",
}
CLASS_NAMES = (*CHARACTER_CLASSES, "symbol")


@dataclass(frozen=True)
class LanguageProfile:
    """Expected relative frequencies of character classes and common lowercase words in a language."""

    language: str
    class_shares: Mapping[str, float]
    word_shares: Mapping[str, float]


def zipf_profile(
    language: str, ranked_words: str, uppercase_share: float = 0.025
) -> LanguageProfile:
    """Build a profile for a Latin-script language. By Zipf's law, the word of rank r has frequency 0.1 / (r + 1)."""
    class_shares = {
        "space": 0.16,
        "capital": uppercase_share,
        "punctuation": 0.025,
        "digit": 0.004,
        "symbol": 0.001,
    }
    word_shares = {
        word: 0.1 / (rank + 1)
        for rank, word in enumerate(ranked_words.split(), start=1)
    }
    return LanguageProfile(
        language,
        {"small_letter": 1 - sum(class_shares.values()), **class_shares},
        word_shares,
    )


# The 20 most common words in each language's written text, in descending order of frequency.
DEFAULT_PROFILES = (
    zipf_profile(
        "en", "the of and to a in is that for it as was with be by on not he i this"
    ),
    zipf_profile(
        "de",
        "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
        0.05,
    ),
    zipf_profile(
        "fr", "de la le et les des en à un du une que est pour qui dans a par plus pas"
    ),
    zipf_profile(
        "es", "de la que el en y a los se del las un por con no una su para es al"
    ),
)
