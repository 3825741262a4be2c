"""Normalize common text obfuscations: mixed case, homoglyphs and leetspeak."""

import re
import unicodedata

# Maps letters of other scripts to the Latin letters that they or their capitals resemble.
HOMOGLYPHS = {
    **str.maketrans("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw"),
    **str.maketrans("αβεζηικμνορτυχ", "abezhikmnoptyx"),
    **str.maketrans("ıɑɡ", "iag"),
}
# Invisible characters to strip: the soft hyphen and zero-width spaces and joiners.
INVISIBLE_CHARS = dict.fromkeys([0x00AD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF])
# Placeholder for a 1, which may mean i or l. This character never occurs in an input word.
I_OR_L = "|"
# Maps leetspeak digits and symbols to the letters they represent.
LEET_SUBSTITUTIONS = str.maketrans("0134578!$@", f"o{I_OR_L}eastbisa")

_CONFUSABLES = HOMOGLYPHS | INVISIBLE_CHARS
_CONFUSABLE_PATTERN = re.compile(f"[{''.join(map(chr, _CONFUSABLES))}]")
# Leading and embedded symbols are part of a word; trailing symbols are punctuation.
_WORD_PATTERN = re.compile(r"[$@]?[^\W_]+(?:[!$@]{1,2}[^\W_]+)*")


def normalize_text(text: str) -> str:
    """Return the text as normalized lower-case words, each with one space before and after it.

    ``"You 1D10T!!"`` becomes ``" you idiot "``. Numbers are unchanged. Accents are kept because
    in many languages they are all that separates an insult from a harmless word.
    """
    return normalize_keeping_ambiguity(text).replace(I_OR_L, "i")


def normalize_keeping_ambiguity(text: str) -> str:
    """Normalize like ``normalize_text``, but replace each 1 in a word with ``I_OR_L``."""
    text = unicodedata.normalize("NFKC", text).lower()
    if not text.isascii() and _CONFUSABLE_PATTERN.search(text):
        text = text.translate(_CONFUSABLES)
    words = [
        (
            word
            if word.isalpha() or word.lstrip("$@").isdigit()
            else word.translate(LEET_SUBSTITUTIONS)
        )
        for word in _WORD_PATTERN.findall(text)
    ]
    return " ".join(["", *words, ""])


def collapse_ambiguous_letters(text: str) -> str:
    """Map i, l and ``I_OR_L`` to one letter, so all variants of a word share a canonical form."""
    return text.replace(I_OR_L, "i").replace("l", "i")


def are_spellings_compatible(left: str, right: str) -> bool:
    """Return whether two spellings differ only where one has ``I_OR_L``.

    Both must have the same ``collapse_ambiguous_letters`` form.
    """
    return left == right or all(
        a == b or I_OR_L in (a, b) for a, b in zip(left, right, strict=True)
    )
