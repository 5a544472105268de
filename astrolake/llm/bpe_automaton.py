"""Tokenization automaton: byte-pair merges compiled into a deterministic automaton.

The automaton reads tokens and accepts exactly the sequences that merging gives. Its states
are the tokens read last. It starts with all single symbols following each other, and every
merge ``(u, v) -> w``, in order, adds one gadget: ``w`` may follow what ``u`` may follow and be
followed by what may follow ``v``, and ``v`` may no longer follow ``u``. A table row is thus a
copy of an earlier row with some entries struck out. Rows are kept as that history, and an
entry is worked out when it is first read; written out, the table would hold 2.4 billion.

Of all ways to cut a word into tokens, the automaton accepts one. Encoding walks the word along
the arcs, longest token first, and steps back where no arc goes on. Decoding emits each arc's
label, its token.
"""

from __future__ import annotations

import hashlib
import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from astrolake.llm.texts import map_texts, remembered

#: Distinct words whose tokens a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 800_000
#: First letters by which long tokens are looked up.
LETTERS = 5
#: Latin letters and then ASCII marks: two words, whatever the tokenizer's pattern does with
#: digits, apostrophes and white space.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-/:-@\[-`{-~]*)")


class MergeAutomaton:
    """The automaton of one vocabulary and its ordered merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.vocabulary, self.word_end = vocabulary, word_end
        self.struck: dict[tuple[int, int], int] = {}
        self.gadgets: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            u, v, w = vocabulary[left], vocabulary[right], vocabulary[left + right]
            if w in self.gadgets:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.struck[u, v] = rank
            self.gadgets[w] = (rank, u, v)
        # The longest token with the same first letters bounds the search for the next one.
        self.reach: dict[str, int] = {}
        for token in vocabulary:
            token = token.removesuffix(word_end) if word_end else token
            if len(token) >= LETTERS:
                self.reach[token[:LETTERS]] = max(len(token), self.reach.get(token[:LETTERS], 0))
        self.arcs: dict[int, bool] = {}
        self.begin = self._begin()

    def _entry(self, u: int, v: int, when: int) -> bool:
        """Whether ``v`` could follow ``u`` once the gadgets before ``when`` were added."""
        single = (-1, u, v)
        while True:
            if self.struck.get((u, v), when) < when:
                return False
            a, b = self.gadgets.get(u, single), self.gadgets.get(v, single)
            if a[0] < 0 and b[0] < 0:
                return True
            if u == v:
                when, u, v = a[0], a[2], a[1]
            elif a[0] > b[0]:
                when, u = a[0], a[2]
            elif b[1] == b[2] == u:
                return False  # of three equal tokens the first two merge
            else:
                when, v = b[0], b[1]

    def follows(self, u: int, v: int) -> bool:
        """Whether the state after token ``u`` has an arc for token ``v``."""
        known = self.arcs[u << 32 | v] = self._entry(u, v, len(self.gadgets))
        return known

    def _begin(self) -> dict[str, int]:
        """The arcs of the start state: tokens that their own merges do make."""
        made = {}
        for token, (rank, u, v) in self.gadgets.items():
            made[token] = made.get(u, True) and made.get(v, True) and self._entry(u, v, rank)
        return {t: i for t, i in self.vocabulary.items() if made.get(i, True)}

    def encode(self, word: str) -> list[int]:
        """The token ids of one word."""
        token_at, end, n = self.begin.get, self.word_end, len(word)
        whole = token_at(word + end)
        if whole is not None:
            return [whole]
        # One state at most is reached at each place, so a place left once is never tried again.
        reach, arcs, follows = self.reach, self.arcs, self.follows
        ids, places, dead, at, state = [], [], set(), 0, None
        while at < n:
            stop = at + reach.get(word[at:at + LETTERS], LETTERS - 1)
            if stop > n:
                stop = n
            while stop > at:
                token = token_at(word[at:stop] if stop < n else word[at:] + end)
                if token is not None and (state is None or (
                        arcs[state << 32 | token] if state << 32 | token in arcs else follows(state, token))
                ) and stop not in dead:
                    ids.append(token)
                    places.append(at)
                    at, state = stop, token
                    break
                stop -= 1
            else:
                if not ids:
                    raise ValueError(f"the vocabulary lacks a symbol of {word!r}")
                dead.add(at)
                at = places.pop()
                ids.pop()
                state = ids[-1] if ids else None
        return ids


class WordTokenizer:
    """Encodes whole texts with the automaton of a tokenizer file, and decodes them.

    The file's own normalizer and pre-tokenizer split a text into words. No word spans a space
    or line break, so texts are cut there first and each distinct piece is encoded once.
    """

    def __init__(self, definition: str, remembered_words: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer

        self.remembered_words = remembered_words
        parts = json.loads(definition)
        model = parts["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.library = Tokenizer.from_str(definition)
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        labels = {i: t for t, i in [*model["vocab"].items(), *self.added.items()]}
        self.labels = np.array([labels.get(i, "") for i in range(max(labels) + 1)], object)
        self.pieces: dict[str, bytes] = {"": b""}
        self.words: dict[str, bytes] = {"": b""}
        # How the tokenizer writes the bytes of a letter.
        self.symbols = {c: self._split(chr(c))[0] for c in range(0xC0, 0x100)}

    def _split(self, piece: str) -> list[str]:
        normal = self.library.normalizer.normalize_str(piece)
        return [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def _encode_piece(self, piece: str) -> bytes:
        plain = PLAIN.fullmatch(piece)
        if plain and "<|" not in piece:
            letters, marks = plain.groups()
            return self._encode_word(letters.lower().translate(self.symbols)) + self._encode_word(marks)
        ids = []
        for part in self.marks.split(piece) if self.marks else (piece,):
            if part in self.added:
                ids.append(self.added[part].to_bytes(4, "little"))
            elif part:
                ids += map(self._encode_word, self._split(part))
        return b"".join(ids)

    def _encode_word(self, word: str) -> bytes:
        known = self.words.get(word)
        if known is None:
            known = self.words[word] = np.array(self.automaton.encode(word), "<u4").tobytes()
        return known

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian 32-bit integers."""
        pieces = text.replace("\n", " ").split(" ")
        known = self.pieces
        try:
            return b"".join([known[p] for p in pieces])
        except KeyError:
            if len(known) > self.remembered_words:
                known.clear()
                self.words = {"": b""}
                self.automaton.arcs.clear()
            for p in pieces:
                if p not in known:
                    known[p] = self._encode_piece(p)
            return b"".join([known[p] for p in pieces])

    def decode(self, ids: np.ndarray) -> str:
        """The arcs' labels, one space between them, as the file has no decoder of its own."""
        return " ".join(self.labels[ids].tolist())


def encode_texts(docs: DataFrame, definition: str, remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text.

    ``definition`` is the content of a tokenizer file with ordered merges. Null and empty texts
    have no ids; repeated rows are encoded alike. ``remembered_words`` trades memory (half a
    kilobyte a word in each Python worker) for time.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def make():
        tokenizer = remembered(shared.value, lambda d: WordTokenizer(d, remembered_words))

        def encode(batch):
            ids = [tokenizer.encode(t or "") for t in batch.column(1).to_pylist()]
            offsets = np.cumsum([0, *(len(b) // 4 for b in ids)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            return [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)]

        return encode

    return map_texts(docs.select("doc_id", "text"), "doc_id long, ids array<int>", make)


def decode_texts(encoded: DataFrame, definition: str, digests: bool = False) -> DataFrame:
    """``doc_id`` and the decoded ``text`` of ``encoded`` (``doc_id``, ``ids``); null ids count
    as none. With ``digests``, the SHA-256 of ids and text instead of the text itself."""
    shared = encoded.sparkSession.sparkContext.broadcast({"definition": definition})

    def run(batches):
        tokenizer = remembered(shared.value, WordTokenizer)
        for batch in batches:
            lists = batch.column(1)
            values = lists.values.to_numpy()
            ends = lists.offsets.to_numpy()
            for at in range(0, batch.num_rows, 256):
                own = [values[a:b] for a, b in zip(ends[at:at + 256], ends[at + 1:at + 257])]
                texts = [tokenizer.decode(v) for v in own]
                columns = [batch.column(0).slice(at, 256)]
                if digests:
                    columns += [pa.array([len(v) for v in own], pa.int64()),
                                pa.array([hashlib.sha256(v.astype("<u4").tobytes()).hexdigest() for v in own]),
                                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts])]
                else:
                    columns.append(pa.array(texts, pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] if digests else ["doc_id", "text"]
    types = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "doc_id long, text string"
    return encoded.select("doc_id", "ids").mapInArrow(run, types)
