"""Token ids of whole texts from a ``tokenizers`` file, looked up word by word.

Texts are cut into words by Arrow, so that Python touches each distinct word of a
block of texts once; the ids of a text are then gathered from those of its words.
"""

from __future__ import annotations

import gc
import re
import string
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# White space as Unicode defines it, which is what tokenizers split at.
_SPACE = "\t-\r \x85\xa0  -     　"
# A text is cut before every space and line break.  That is no border of tokens
# inside a run of three such characters or at the end of one, and the mark that
# stands for the cuts must not occur.
_CUT = "\x1f"
_UNCUT = f"{_CUT}|[{_SPACE}][ \n](?:[{_SPACE}]|$)"
# Marks that may follow the letters of a word and get tokens of their own.  An apostrophe may join the letters behind it.
_MARKS = string.punctuation.replace("'", "")
_LETTER = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]")
_BLOCK = 8 << 20


class WordEncoder:
    """Encodes texts and remembers the ids of the words it met, as little-endian unsigned 32-bit integers.

    For byte-pair tokenizers that split a text at white space (a word may keep
    the one space before it): there, ids of a text are the ids of its words in
    order.  Words are kept without the marks behind them.  At most ``max_words``
    are kept; then the older half goes.
    """

    def __init__(self, definition: str, max_words: int = 1_000_000) -> None:
        self.tokenizer, self.max_words = Tokenizer.from_str(definition), max_words
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_break = self._whole("\n")
        self.known: dict[str, bytes] = {}
        self._learn_letters()

    @property
    def id_bytes(self) -> int:
        """How many bytes (2 or 4) every id of this vocabulary fits in."""
        return 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn_letters(self) -> None:
        """How the byte-pair model spells each letter, so that plain words go to it directly.

        Only letters with which that gives the tokenizer's own ids are kept.
        """
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer

        def spelled(text: str) -> str:
            text = normalizer.normalize_str(text) if normalizer else text
            return "".join(part for part, _ in splitter.pre_tokenize_str(text)) if splitter else text

        letters = [chr(x) for x in range(0x250) if _LETTER.match(chr(x))]
        self.letters = {ord(x): spelled(x) for x in letters}
        self.space = spelled(" a").removesuffix(spelled("a"))
        for x in letters:
            if any(self._plain(lead, word) != self._whole(lead + word) for lead in ("", " ") for word in (x, f"a{x}b", x + x)):
                del self.letters[ord(x)]

    def _plain(self, lead: str, letters: str) -> bytes:
        tokens = self.tokenizer.model.tokenize((self.space if lead == " " else "") + letters.translate(self.letters))
        return b"".join([token.id.to_bytes(4, "little") for token in tokens])

    def _look_up(self, words: Sequence[str]) -> list[bytes]:
        """The ids of each word; those of new words are learnt."""
        if len(self.known) > self.max_words:
            self.known = dict(islice(self.known.items(), len(self.known) - self.max_words // 2, None))
        known, letters, marks = self.known, frozenset(map(chr, self.letters)), {"": b""}
        ids, others = list(map(known.get, words)), []
        for place, own in enumerate(ids):
            if own is None:
                word = words[place]
                stem = word.rstrip(_MARKS)
                mark, after_break = word[len(stem) :], stem[:1] == "\n"
                if after_break:
                    stem = stem[1:]
                own = known.get(stem) if mark or after_break else None
                plain = stem[1:] if stem[:1] == " " else stem
                if not plain or not letters.issuperset(plain):
                    others.append(place)
                    continue
                if own is None:
                    own = known[stem] = self._plain(stem[: len(stem) - len(plain)], plain)
                if mark not in marks:
                    marks[mark] = self._whole(mark)
                ids[place] = (self.line_break if after_break else b"") + own + marks[mark]
        for place, encoding in zip(others, self.tokenizer.encode_batch_fast([words[x] for x in others], add_special_tokens=False)):
            ids[place] = known[words[place]] = np.array(encoding.ids, "<u4").tobytes()
        return ids

    def _gathered(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text begins among them."""
        cut = pc.replace_substring(pc.replace_substring(texts, " ", f"{_CUT} "), "\n", f"{_CUT}\n")
        pieces = pc.split_pattern(cut, _CUT)
        bounds, words = pieces.offsets.to_numpy() - pieces.offsets[0].as_py(), pieces.flatten().dictionary_encode()
        del cut, pieces
        pa.default_memory_pool().release_unused()
        ids = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        lengths = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        starts, pool = np.cumsum(lengths, dtype=np.int32) - lengths, np.frombuffer(b"".join(ids), "<u4")
        places = words.indices.to_numpy()
        length = lengths[places]
        before = np.concatenate([np.zeros(1, np.int32), np.cumsum(length, dtype=np.int32)])
        chosen = np.repeat(starts[places] - before[:-1], length)
        chosen += np.arange(before[-1], dtype=np.int32)
        return pool[chosen], before[bounds]

    def _encode_block(self, texts: pa.LargeStringArray, end: int | None) -> Iterator[np.ndarray]:
        whole = pc.match_substring_regex(texts, _UNCUT)
        for name in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, name))
        ids, starts = self._gathered(pc.if_else(whole, "", texts) if pc.any(whole).as_py() else texts)
        last = np.array([] if end is None else [end], "<u4")
        for row, as_one in enumerate(whole.to_pylist()):
            own = np.frombuffer(self._whole(texts[row].as_py()), "<u4") if as_one else ids[starts[row] : starts[row + 1]]
            yield np.concatenate([own, last])

    def encode(self, texts: pa.Array, end: int | None = None) -> Iterator[np.ndarray]:
        """The ids of each text (null: none), each followed by the id ``end`` if given."""
        texts = texts.cast(pa.large_string()).fill_null("")
        sizes, first = np.cumsum(pc.binary_length(texts).to_numpy()), 0
        while first < len(texts):
            done = sizes[first - 1] if first else 0
            stop = max(first + 1, int(np.searchsorted(sizes, done + _BLOCK, "right")))
            yield from self._encode_block(texts.slice(first, stop - first), end)
            first = stop


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file of this machine to all tasks, which turn it into an encoder by :func:`encoder_of`."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"definition": file.read()})


def encoder_of(shared: Broadcast) -> WordEncoder:
    """The encoder of this Python worker, which keeps it between tasks, so that words stay known."""
    if "encoder" not in shared.value:
        gc.collect()  # functions of earlier jobs refer to themselves and keep their encoder until then
        shared.value["encoder"] = WordEncoder(shared.value["definition"])
    return shared.value["encoder"]
