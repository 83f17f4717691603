"""Token ids of whole texts, with a cache of the pieces that texts share.

The byte-level tokenizers used here never join text across a word-separating
space or a line break, so a text can be encoded one such piece at a time and
each distinct piece only once.  The ids are those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

import numpy as np

#: Distinct pieces a worker remembers (about 200 bytes each).
PIECES_KEPT = 1_000_000
#: Texts cut into pieces at once; few enough that the pieces are still in the processor's cache when they are looked up.
TEXTS_PER_STEP = 128
#: Strings handed to the tokenizer at once; its results take far more memory than their ids.
STRINGS_PER_CALL = 2_048
#: New pieces joined into one of these strings; the tokenizer's fixed cost for a string exceeds that of a word.
PIECES_PER_STRING = 256

#: A space or line break inside a run of white space: here the tokenizer's pieces don't start at each of them.
_INNER_SPACE = re.compile(r"\s[ \n](?:\s|\Z)")
#: Marks that the tokenizer cuts off the letter or digit before them.
_MARKS = ".,;:!?"

_LOADED: dict[tuple[str, bool], TextEncoder] = {}


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with a byte-level BPE file.

    The string of a control token in a text is ordinary text, unless
    ``control`` asks for the token's own id, as the tokenizers library gives by
    default.
    """

    def __init__(self, path: str, control: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = not control
        self._control = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()] if control else []
        self._spaced: dict[str, bytes] = {}
        self.id_limit = self._tokenizer.get_vocab_size(with_added_tokens=True)
        # Byte-level vocabularies write a space and a line break as these letters.
        self._starts = np.array([(self._tokenizer.id_to_token(i) or "").startswith(("\u0120", "\u010a")) for i in range(self.id_limit)])

    def _encode(self, texts: list[str]) -> list[bytes]:
        ids = []
        for i in range(0, len(texts), STRINGS_PER_CALL):
            found = self._tokenizer.encode_batch_fast(texts[i:i + STRINGS_PER_CALL], add_special_tokens=False)
            ids += [np.array(x.ids, "<u4").tobytes() for x in found]
        return ids

    def _is_whole(self, text: str) -> bool:
        """Whether a text must be encoded whole: white space is cut in another way around control tokens, too."""
        return any(token in text for token in self._control) or _INNER_SPACE.search(text) is not None

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of each piece with the white space before it: its own line break, else a space."""
        marked = {}
        for p in pieces:
            word = p.rstrip(_MARKS)
            if len(word) < len(p) and word[-1:].isalnum():
                marked[p] = word
        words = list({marked.get(p, p) for p in pieces}.difference(self._spaced))
        ids = self._encode_words(words)
        marks = list({p[len(word):] for p, word in marked.items()})
        marks = dict(zip(marks, self._encode(marks)))
        for p, word in marked.items():
            ids[p] = (ids.get(word) or self._spaced[word]) + marks[p[len(word):]]
        return ids

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        # A word split by white space is itself: it holds none, but for a line break before it.
        plain = [w for w in words if w.split() == [w.removeprefix("\n")]]
        out = {}
        for i in range(0, len(plain), STRINGS_PER_CALL * PIECES_PER_STRING):
            step = plain[i:i + STRINGS_PER_CALL * PIECES_PER_STRING]
            groups = [step[j:j + PIECES_PER_STRING] for j in range(0, len(step), PIECES_PER_STRING)]
            for group, ids in zip(groups, self._encode([(" " + " ".join(group)).replace(" \n", "\n") for group in groups])):
                # Such a word starts at the only one of its tokens that holds white space.
                start = (np.flatnonzero(self._starts[np.frombuffer(ids, "<u4")]) * 4).tolist()
                out.update(zip(group, map(ids.__getitem__, map(slice, start, [*start[1:], len(ids)]))))
        rest = [w for w in words if w not in out]
        return out | dict(zip(rest, self._encode([w if w.startswith("\n") else " " + w for w in rest])))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each whole text; a null text counts as empty."""
        texts = [t or "" for t in texts]
        return [ids for i in range(0, len(texts), TEXTS_PER_STEP) for ids in self._encode_texts(texts[i:i + TEXTS_PER_STEP])]

    def _encode_texts(self, texts: list[str]) -> list[bytes]:
        split = [None if self._is_whole(t) else t.replace("\n", " \n").split(" ") for t in texts]
        known = self._spaced
        needed = set().union(*(pieces[1:] for pieces in split if pieces))
        new = list(needed.difference(known))
        full = len(known) + len(new) > PIECES_KEPT
        if full and 8 * len(new) > sum(len(pieces) for pieces in split if pieces):
            known.clear()  # mostly new pieces: these texts are of another kind
            new, full = list(needed), False
        added = self._encode_pieces(new)
        known.update(added)
        first = iter(self._encode([t if pieces is None else pieces[0] for t, pieces in zip(texts, split)]))
        ids = [
            next(first) if pieces is None else b"".join([next(first), *map(known.__getitem__, pieces[1:])])
            for pieces in split
        ]
        if full:  # the pieces met first are the common ones; later ones are kept for this call alone
            for p in added:
                del known[p]
        return ids


def encoder(path: str, control: bool = False) -> TextEncoder:
    """This worker's encoder for a tokenizer file, loaded once per process."""
    if (path, control) not in _LOADED:
        _LOADED[path, control] = TextEncoder(path, control)
    return _LOADED[path, control]
