"""Match a weighted lexicon against text that may contain obfuscated words."""

import re
import unicodedata
from collections.abc import Iterable, Sequence

import ahocorasick

# Maps lowercase Cyrillic, Greek and small-capital letters to their Latin lookalikes.
HOMOGLYPHS = {
    **dict(zip("авеһнікјморԛѕтухсԁԝӏ", "abehhikjmopqstyxcdwl", strict=True)),
    **dict(zip("αβεηικμνορτυχωϲ", "abenikmvoptuxwc", strict=True)),
    **dict(zip("ᴀʙᴄᴅᴇɢʜɪᴊᴋʟᴍɴᴏᴘʀꜱᴛᴜᴠᴡʏᴢıɡ", "abcdeghijklmnoprstuvwyzig", strict=True)),
}
# Maps leetspeak digits to letters. Since 1 can mean either i or l, both normalize to i.
LEET_CHAR_MAP = {
    "0": "o",
    "1": "i",
    "l": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
# Leetspeak symbols, treated as letters only when followed by a letter or digit.
LEET_SYMBOL_TABLE = str.maketrans("@$!", "asi")

LEET_SYMBOL_PATTERN = re.compile(r"[@$!]{1,3}(?=[^\W_])")
SPECIAL_CHAR_PATTERN = re.compile(r"[^\x00-\x7fß-öø-ÿ]")
ASCII_FOLDING_TABLE = bytes(
    (
        byte
        if byte > 127
        else ord(
            LEET_CHAR_MAP.get(chr(byte), chr(byte)) if chr(byte).isalnum() else " "
        )
    )
    for byte in range(256)
)
STEM_WILDCARD = "*"


def normalize_words(text: str) -> list[bytes]:
    """Split text into UTF-8 words, normalizing case, width, homoglyphs and leetspeak and removing invisible characters.

    Precomposed accented letters are preserved, since accents distinguish words in most languages.
    """
    normalized = SPECIAL_CHAR_PATTERN.sub(
        _normalize_char, unicodedata.normalize("NFKC", text).lower()
    )
    if any(chr(code_point) in normalized for code_point in LEET_SYMBOL_TABLE):
        normalized = LEET_SYMBOL_PATTERN.sub(
            lambda match: match[0].translate(LEET_SYMBOL_TABLE), normalized
        )
    return normalized.encode().translate(ASCII_FOLDING_TABLE).split()


def _normalize_char(match: re.Match) -> str:
    character = match[0]
    category = unicodedata.category(match[0])
    if category == "Cf" or "̀" <= character <= "ͯ":
        return ""
    return HOMOGLYPHS.get(character, character) if category[0] in "LMN" else " "


class LexiconMatcher:
    """An Aho-Corasick automaton over normalized terms and exception phrases.

    Both match whole words, or word prefixes if they end in ``*``.
    """

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str] = ()):
        self._automaton = ahocorasick.Automaton()
        for term_index, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if normalized := b" ".join(normalize_words(term)).decode():
                pattern = (
                    f" {normalized}"
                    if term.endswith(STEM_WILDCARD)
                    else f" {normalized} "
                )
                self._automaton.add_word(
                    pattern, (len(pattern), len(normalized), term_index)
                )
        self._automaton.make_automaton()

    def find(self, text: str) -> tuple[int, list[tuple[int, int]]]:
        """Return the word count and the ``(offset, term index)`` of each match not covered by an exception."""
        words = normalize_words(text)
        if not len(self._automaton):
            return len(words), []
        matches = self._automaton.iter(b" ".join([b"", *words, b""]).decode())
        spans = sorted(
            (end - pattern_length, term_index is not None, term_length, term_index or 0)
            for end, (pattern_length, term_length, term_index) in matches
        )
        term_matches, exception_end = [], -1
        for start, is_term, term_length, term_index in spans:
            if not is_term:
                exception_end = max(exception_end, start + term_length)
            elif start + term_length > exception_end:
                term_matches.append((start, term_index))
        return len(words), term_matches
