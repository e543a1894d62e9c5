"""Fast encoding of whole texts with a tokenizer that never joins text across white space."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: A letter before full stops or commas at a word's end always ends a token. Not so the dotted
#: capital I, whose dot becomes a mark of its own in lower case.
_TAIL = r"([^\P{L}\x{130}])([.,]+)([\t-\r ]|$)"
MAX_KNOWN = 400_000
#: Texts whose ids are put together at a time.
TEXTS = 500


class WordTokenizer:
    """Encodes each different word once and looks it up afterwards.

    This gives the ids of the whole text only for tokenizers that drop white space and treat
    the words between it alone, such as BPE with word ends. At most ``MAX_KNOWN`` words are
    remembered at a time."""

    _open: dict[str, WordTokenizer] = {}

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True

    @classmethod
    def shared(cls, path: str) -> WordTokenizer:
        """One tokenizer per process and file."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def _learn(self, new: list[str]) -> None:
        """Encodes new words. Those made of letters alone are single tokens of the split, so many go
        in one text and come apart again where a word ends."""
        plain = [w for w in new if w.isalpha() and "\u0130" not in w]
        texts = [" ".join(plain[k : k + 1000]) for k in range(0, len(plain), 1000)]
        for k, e in enumerate(self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(e.ids, self.dtype)
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize
            data, begin = ids.tobytes(), 0
            for w, end in zip(plain[k * 1000 : (k + 1) * 1000], ends.tolist(), strict=True):
                self.known[w] = data[begin:end]
                begin = end
        other = [w for w in new if w not in self.known]
        for w, e in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            self.known[w] = np.array(e.ids, self.dtype).tobytes()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, ``end_id`` after each, and the number of ids of each text.
        NULL is an empty text."""
        spaced = pc.replace_substring_regex(pc.fill_null(texts, ""), _TAIL, r"\1 \2\3")
        split = pc.ascii_split_whitespace(spaced)
        flat, counts = split.flatten().dictionary_encode(), pc.list_value_length(split).to_numpy(zero_copy_only=False)
        words = flat.dictionary.to_pylist()
        known = self.known
        self._learn([w for w in words if w not in known])
        table = [known[w] for w in words]
        if len(known) > MAX_KNOWN:
            known.clear()
        ids = np.frombuffer(b"".join(table) + np.array([end_id], self.dtype).tobytes(), self.dtype)
        size = np.array([len(x) for x in table] + [self.dtype.itemsize], np.int32) // self.dtype.itemsize
        first = np.cumsum(size, dtype=np.int32) - size
        index, ends = flat.indices.to_numpy(), np.cumsum(counts)
        done, lengths = [], []
        for at in range(0, len(counts), TEXTS):  # in parts, as every id needs several numbers
            own = ends[at : at + TEXTS]
            begin = own[0] - counts[at]
            row = np.insert(index[begin : own[-1]], own - begin, len(table))  # the end mark after each text
            n = size[row]
            stop = np.cumsum(n)
            done.append(ids[np.repeat(first[row] - (stop - n), n) + np.arange(stop[-1], dtype=np.int32)])
            lengths.append(np.diff(stop[own - begin + np.arange(len(own))], prepend=0))
        return np.concatenate([*done, ids[:0]]), np.concatenate([*lengths, size[:0]]).astype(np.int64)
