"""The words of Arrow text batches in any script.

A word ends at every Unicode white space.  In scripts written without spaces between
words, each character counts as a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelhouse.llm.tokenizing import Pieces

WHITE_SPACE = ("\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
#: Marks that may stand around a word without being part of it.
PUNCTUATION = ".,;:!?\"'()[]{}*_-‐‑‒–—―…«»‹›„“”‟‚‘’‛¿¡、。，．：；！？「」『』（）《》،؛؟۔।॥።፣፤፥፦፧၊။។៕"

#: First and last characters of scripts without spaces: Thai, Lao, Tibetan; Burmese; Khmer; Tai scripts; Kana; Han; Yi; more Burmese and Tai; rare Han.
_UNSPACED = np.array([(0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x3005, 0x3007),
                      (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA000, 0xA4CF), (0xA9E0, 0xA9FF),
                      (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)])
_SPACE = np.zeros(256, bool)
_SPACE[[ord(c) for c in WHITE_SPACE if c.isascii()]] = True
_WIDE_SPACES = [ord(c) for c in WHITE_SPACE if not c.isascii()]


def wide_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, code and number of bytes of each character that may be a wide space or of a script without spaces."""
    starts = np.flatnonzero((data == 0xC2) | (data >= 0xE0))
    first, *rest = (data.take(starts + i, mode="clip").astype(np.int32) for i in range(4))
    second, third, fourth = (byte & 0x3F for byte in rest)
    size = 2 + (first >= 0xE0) + (first >= 0xF0)
    codes = np.choose(size - 2, [(first & 0x1F) << 6 | second, (first & 0x0F) << 12 | second << 6 | third,
                                 (first & 0x07) << 18 | second << 12 | third << 6 | fourth])
    return starts, codes, size


class Words(Pieces):
    """The texts of a batch cut before the white-space character that precedes a word."""

    def mark_cuts(self, cut: np.ndarray) -> None:
        data, space = self.data, _SPACE[self.data]
        starts, codes, size = wide_characters(data)
        wide = np.isin(codes, _WIDE_SPACES)
        begin, last = starts[wide], (starts + size)[wide] - 1
        for i in range(3):
            space[np.minimum(begin + i, last)] = True
        cut[:-2] = space[:-1] & ~space[1:]
        self.join_trailing_space(cut)
        cut[begin], cut[last] = cut[last], False
        alone = np.searchsorted(_UNSPACED.ravel() + [0, 1] * len(_UNSPACED), codes, "right") % 2 == 1
        begin, after = starts[alone], (starts + size)[alone]
        cut[begin] |= ~space[begin - 1]
        after = after[after < len(data)]
        cut[after] |= ~space[after]


def plain_words(pieces: pa.Array, more: str = "") -> pa.Array:
    """The lower-cased word of each piece without white space, punctuation or the characters of ``more`` around it."""
    return pc.utf8_trim(pc.utf8_lower(pieces), WHITE_SPACE + PUNCTUATION + more)
