"""Byte-pair encoding of whole texts: propose tokens greedily, verify them in bulk, merge only where needed.

Reads tokenizer files whose words are lower-cased, split by a pattern and
closed by an end-of-word mark. The merge loop runs only where it must:

1. every word new to the worker gets the longest vocabulary entry that matches,
   again and again from left to right;
2. such a proposal is the true encoding exactly when each adjacent pair of its
   tokens is what merging that pair alone would give. All pairs of all new
   words are looked up at once in a table of verdicts, which grows by merging
   each unknown pair once;
3. words with a failing pair go through the exact merges, lowest rank first.

Decoding maps ids back to vocabulary entries, joined by spaces as the file's
missing decoder asks.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from forumlens.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 500_000  # words, and chunks of text between spaces, remembered by a worker; beyond it the memory starts afresh
CACHED_PAIRS = 2_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return [chr(b if b in printable else 256 + rest.index(b)) for b in range(256)]


NO_MERGE = 1 << 62
LONG_WORD = 200  # bytes from which on merges are taken from a queue
# Below this character, all Unicode versions compose, lower-case and class letters alike.
SETTLED = "\u0250"


class WordEncoder:
    """One tokenizer file, with the words and pairs seen so far. Words are UTF-8 bytes inside."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        end, ids = model["end_of_word_suffix"], model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words_of = regex.compile(pattern).findall
        # For other characters, the tokenizers library knows the Unicode version that its ids rest on.
        self.normalized = Tokenizer.from_str(definition).normalizer.normalize_str
        self.split_words = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        self.tokens = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token

        symbols = byte_symbols()
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.inner = [ids[s] for s in symbols]  # a byte inside a word
        self.last = [ids[s + end] for s in symbols]  # a word's last byte, with the end mark
        self.starts: dict[bytes, int] = {}  # entries that leave the word open
        self.closes: dict[bytes, int] = {}  # entries that end it
        for token, i in ids.items():
            closed = token.endswith(end) and token != end
            spelled = bytes(byte_of[c] for c in (token[: -len(end)] if closed else token))
            (self.closes if closed else self.starts)[spelled] = i
        self.bytes_of = {i: (t, False) for t, i in self.starts.items()} | {i: (t, True) for t, i in self.closes.items()}
        self.longest, self.longest_close = max(map(len, self.starts)), max(map(len, self.closes))
        self.joins: dict[int, int] = {}  # two adjacent ids -> rank of their merge and the id it makes
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.joins[ids[left] << 20 | ids[right]] = rank << 20 | ids[left + right]
        self.known: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.verdicts: dict[int, bool] = {}

    def merge(self, word: bytes, closed: bool = True) -> list[int]:
        """Exact byte-pair merging: always the lowest-ranked adjacent pair, leftmost first."""
        ids = [self.inner[b] for b in word]
        if closed:
            ids[-1] = self.last[word[-1]]
        if len(ids) >= LONG_WORD:
            return self._merge_long(ids)
        rank_of = self.joins.get
        ranks = [rank_of(left << 20 | right, NO_MERGE) for left, right in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != NO_MERGE:
            i = ranks.index(best)
            ids[i : i + 2] = [best & 0xFFFFF]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of(ids[i - 1] << 20 | ids[i], NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank_of(ids[i] << 20 | ids[i + 1], NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for any length of word: they wait in a queue by rank, then place."""
        rank_of, n = self.joins.get, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(rank, i) for i in range(n - 1) if (rank := rank_of(ids[i] << 20 | ids[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            k = after[i]
            if ids[i] < 0 or k == n or rank_of(ids[i] << 20 | ids[k]) != rank:
                continue  # one of the two has merged since
            ids[i], ids[k] = rank & 0xFFFFF, -1
            after[i] = end = after[k]
            if end < n:
                before[end] = i
            for left, right in ((before[i], i), (i, end)):
                if left >= 0 and right < n and (rank := rank_of(ids[left] << 20 | ids[right])) is not None:
                    heapq.heappush(queue, (rank, left))
        return [i for i in ids if i >= 0]

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match over one word; only an entry that closes the word may take its last byte."""
        starts, found, at, stop = self.starts, [], 0, len(word)
        while stop - at > self.longest_close or (closing := self.closes.get(word[at:])) is None:
            to = min(stop - 1, at + self.longest)
            while (token := starts.get(word[at:to])) is None:
                to -= 1
            found.append(token)
            at = to
        found.append(closing)
        return found

    def _compatible(self, pair: int) -> bool:
        """Whether merging the bytes of two adjacent tokens gives back just these two."""
        left, right = pair >> 20, pair & 0xFFFFF
        (a, _), (b, closed) = self.bytes_of[left], self.bytes_of[right]
        return self.merge(a + b, closed) == [left, right]

    def learn(self, words: list[str]) -> None:
        """Encode new words and remember them."""
        spelled = [w.encode() for w in words]
        proposed = [self.propose(w) for w in spelled]
        lengths = np.fromiter(map(len, proposed), dtype=np.int64, count=len(proposed))
        flat = np.fromiter((t for p in proposed for t in p), dtype=np.int64, count=int(lengths.sum()))
        ends = np.cumsum(lengths)
        within = np.ones(len(flat), dtype=bool)
        within[ends - 1] = False  # a word's last token has no follower
        pairs, place = np.unique((flat[:-1] << 20 | flat[1:])[within[:-1]], return_inverse=True)
        if len(self.verdicts) > CACHED_PAIRS:
            self.verdicts.clear()
        verdicts = self.verdicts
        for pair in pairs.tolist():
            if pair not in verdicts:
                verdicts[pair] = self._compatible(pair)
        good = np.ones(len(flat), dtype=bool)
        good[within] = np.array([verdicts[p] for p in pairs.tolist()], dtype=bool)[place]
        whole = np.logical_and.reduceat(good, ends - lengths)
        for i in np.flatnonzero(~whole).tolist():
            proposed[i] = self.merge(spelled[i])
        for word, ids in zip(words, proposed):
            self.known[word] = struct.pack(f"<{len(ids)}I", *ids)

    def _words(self, chunk: str) -> list[str]:
        """A chunk composed, lower-cased letter by letter and split."""
        if chunk.isascii() or max(chunk) < SETTLED:
            return self.words_of(unicodedata.normalize("NFC", chunk).lower())
        return [word for word, _ in self.split_words(self.normalized(chunk))]

    def _learn_chunks(self, chunks: list[str]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        split = [self._words(c) for c in chunks]
        known = self.known
        if new := [w for w in set().union(*split) if w not in known]:
            self.learn(new)
        for chunk, words in zip(chunks, split):
            self.chunks[chunk] = known[words[0]] if len(words) == 1 else b"".join([known[w] for w in words])

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of each text, as unsigned 32-bit integers; special tokens in a text count as such.

        No rule of the tokenizer reaches across a space or line break, so texts
        are looked up by the chunks between these.
        """
        split = []
        for text in texts:
            parts = self.split_special.split(text) if "<|" in text else [text]  # every second part is a special token
            split.append([p if i % 2 else p.replace("\n", " ").split(" ") for i, p in enumerate(parts)])
        if len(self.chunks) > CACHED_WORDS:
            self.chunks.clear()
        chunks = self.chunks
        if new := set().union(*(part for parts in split for part in parts[::2])).difference(chunks):
            self._learn_chunks(list(new))
        encoded = []
        for parts in split:
            ids = [struct.pack("<I", self.special[p]) if i % 2 else b"".join(map(chunks.__getitem__, p)) for i, p in enumerate(parts)]
            encoded.append(np.frombuffer(b"".join(ids), dtype="<u4"))
        return encoded

    def decode(self, ids: np.ndarray) -> str:
        tokens = self.tokens
        return " ".join([tokens[i] for i in ids.tolist()])


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept with what it has learnt for a Python worker's later tasks."""
    return WordEncoder(definition)


def _read_definition(path: str | None) -> str:
    """The tokenizer file's text; ``path`` may be left out where TOKENIZER_DIR names its folder."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def _over_texts(docs: DataFrame, tokenizer: str | None, schema: str, describe) -> DataFrame:
    """Encode ``docs(doc_id, text)`` batch by batch; ``describe`` turns texts' ids into the columns after ``doc_id``.

    The driver reads the tokenizer file and broadcasts it (its size is that of
    the vocabulary), so executors need no copy.
    """
    definition = docs.sparkSession.sparkContext.broadcast(_read_definition(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                columns = describe(encoder, encoder.encode(t or "" for t in part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns.values()], names=["doc_id", *columns])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` for every row of ``docs``; a null text counts as empty and has no tokens."""

    def describe(_, encoded):
        sizes = np.cumsum([0, *map(len, encoded)])
        flat = pa.array(np.concatenate(encoded).astype(np.int32) if encoded else np.zeros(0, np.int32))
        return {
            "n_tokens": pa.array([len(e) for e in encoded], pa.int64()),
            "token_ids": pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), flat),
        }

    return _over_texts(docs, tokenizer, "doc_id long, n_tokens long, token_ids array<int>", describe)


def encoding_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: fingerprints of each text's ids and of what they decode to."""

    def describe(encoder, encoded):
        return {
            "n_tokens": pa.array([len(e) for e in encoded], pa.int64()),
            "ids_sha256": pa.array([hashlib.sha256(e.tobytes()).hexdigest() for e in encoded], pa.string()),
            "decoded_sha256": pa.array([hashlib.sha256(encoder.decode(e).encode()).hexdigest() for e in encoded], pa.string()),
        }

    return _over_texts(docs, tokenizer, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", describe)


def token_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and fingerprints of the encoding of every document."""
    return encoding_digests(read_table(spark, tables_dir, "documents"))
