"""Pre-tokenization: splitting texts into the words that byte-level BPE encodes independently.

Letter and digit classes depend on the Unicode version, but token ids must not. Splitting is pinned
to Unicode 16 to match tiktoken 0.14, although the ``regex`` module supports later versions.
"""

import pyarrow as pa
import pyarrow.compute as pc
import regex

from reelstar.llm.blocks import decoded

# The code points, in hexadecimal, that became letters and digits after Unicode 16.
_NEWER_UNICODE_LETTERS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3
187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_DIGITS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"

_NEWER_UNICODE_PATTERN = regex.sub(
    r"\s*(\w+)\s*",
    lambda match: chr(int(match[1], 16)),
    f"[{_NEWER_UNICODE_LETTERS} {_NEWER_UNICODE_DIGITS}]",
)
_NONCHARACTER = "\U0010ffff"


def split_by_pattern(texts: pa.BinaryArray, pattern: str) -> pa.ListArray:
    """Return all matches in each UTF-8 text as bytes. ``pattern`` must have no capturing groups."""
    word_regex = regex.compile(pattern)

    def split_text(text: str, has_newer_unicode: bool) -> list[str]:
        if not has_newer_unicode:
            return word_regex.findall(text, concurrent=False)
        masked = regex.sub(_NEWER_UNICODE_PATTERN, _NONCHARACTER, text)
        return [text[slice(*match.span())] for match in word_regex.finditer(masked)]

    needs_masking = pc.match_substring_regex(
        texts.cast(pa.string(), safe=False), _NEWER_UNICODE_PATTERN
    )
    return pa.array(
        map(split_text, decoded(texts), needs_masking.to_pylist()),
        pa.list_(pa.binary()),
    )
