"""Byte-pair encoding of whole texts with a vocabulary file, and decoding.

Texts are cut into words, and the distinct words of a batch go into a trie. The encoding of a word
is fixed by the last token of each of its prefixes: a token can end a prefix only if it fits the
last token of the shorter prefix before it, and exactly one does. Walking the trie depth first
passes these last tokens down, so a prefix that many words share is encoded once.
"""

from __future__ import annotations

import gc
import json
import re
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from candlelake.llm.words import sliced
from candlelake.workspace import ship_package

#: Controls that Python's str.split takes for white space and Unicode does not.
NOT_SPACE = re.compile("[\x1c-\x1f]")
SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
REMEMBERED_WORDS = 600_000
#: Added to the code of a word's last letter; letters that stand for bytes have codes below it.
WORD_END = 512


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in printable else next(free)) for b in range(256)]


class WordTokenizer:
    """A lower-casing tokenizer with word-end marks, read from its JSON description."""

    def __init__(self, description: str) -> None:
        parsed = json.loads(description)
        model = parsed["model"]
        self.end: str = model["end_of_word_suffix"]
        self.ids: dict[str, int] = {self.marked(token): i for token, i in model["vocab"].items()}
        self.ranks = {tuple(map(self.marked, pair)): rank for rank, pair in enumerate(model["merges"])}
        self.special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.pieces = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = dict(enumerate(byte_letters()))
        self.tokens = {i: token for token, i in {**model["vocab"], **self.special}.items()}
        #: The length of the longest token that ends with each three symbols.
        self.reach: dict[str, int] = {}
        for token in self.ids:
            if len(token) > 2:
                self.reach[token[-3:]] = max(self.reach.get(token[-3:], 0), len(token))
        self.longest = max(map(len, self.ids))
        self.fits: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.coded: dict[str, bytes] = {}

    def marked(self, token: str) -> str:
        """The token with one character for each symbol: a last letter and its word-end mark become one."""
        if token.endswith(self.end) and len(token) > len(self.end):
            token = token.removesuffix(self.end)
            return token[:-1] + chr(ord(token[-1]) + WORD_END)
        return token

    def merged(self, parts: list[str]) -> list[str]:
        """The vocabulary's merges applied in their order, the leftmost first."""
        while len(parts) > 1:
            ranks = [self.ranks.get(pair, len(self.ranks)) for pair in zip(parts, parts[1:])]
            rank = min(ranks)
            if rank == len(self.ranks):
                break
            at = ranks.index(rank)
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]]
        return parts

    def follows(self, before: str, token: str) -> bool:
        """Whether merging leaves the two tokens (or, with nothing before, the one) as they are."""
        fit = self.fits.get((before, token))
        if fit is None:
            parts = [before, token] if before else [token]
            fit = self.merged([*before, *token]) == parts
            if len(self.fits) > 2 * REMEMBERED_WORDS:
                self.fits.clear()
            self.fits[before, token] = fit
        return fit

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The token ids of each word of byte letters, as little-endian 32-bit integers."""
        trie: dict = {}
        for word in words:
            node = trie
            for letter in word[:-1]:
                if letter not in node:
                    node[letter] = {}
                node = node[letter]
            node[chr(ord(word[-1]) + WORD_END)] = word
        ids, reach, fits = self.ids, self.reach, self.fits
        encoded = {}
        #: The state of a prefix is its last token and the state of what is before that token.
        #: `states` has those of the current node's prefixes by length.
        states: list[tuple] = []
        waiting: list[tuple] = [(0, "", ("", None), trie)]
        while waiting:
            depth, before, state, node = waiting.pop()
            if depth == len(states):
                states.append(state)
            else:
                states[depth] = state
            for symbol, below in node.items():
                tail = before + symbol
                length = min(reach.get(tail[-3:], 2), depth + 1)
                while length > 1:
                    token = tail[-length:]
                    if token in ids:
                        last = states[depth + 1 - length][0]
                        fit = fits.get((last, token))
                        if self.follows(last, token) if fit is None else fit:
                            break
                    length -= 1
                else:
                    token = symbol
                state = (token, states[depth + 1 - length])
                if isinstance(below, dict):
                    waiting.append((depth + 1, tail[-self.longest :], state, below))
                    continue
                found = []
                while state[1]:
                    found.append(ids[state[0]])
                    state = state[1]
                encoded[below] = struct.pack(f"<{len(found)}I", *reversed(found))
        return encoded

    def folded(self, chunk: str) -> str:
        """Composed and in lower case, letter by letter: a sigma looks the same wherever it stands."""
        if chunk.isascii():
            return chunk.lower()
        composed = unicodedata.normalize("NFC", chunk)
        return "".join(c.lower() for c in composed) if "\u03a3" in composed else composed.lower()

    def learn(self, chunks: set[str]) -> None:
        """Encode pieces of text without white space and remember them."""
        words = {}
        for chunk in chunks:
            found = self.pieces.findall(self.folded(chunk))
            if not (chunk.isascii() and chunk.isprintable()):  # those letters stand for themselves
                found = [w.encode().decode("latin-1").translate(self.letters) for w in found]
            words[chunk] = found
        if len(self.coded) > REMEMBERED_WORDS:
            self.coded = {}
        new = {w for found in words.values() for w in found if w not in self.coded}
        self.coded |= self.encode_words(new)
        for chunk, found in words.items():
            self.known[chunk] = b"".join([self.coded[w] for w in found])

    def forget(self) -> None:
        """Free the memory of all words seen so far."""
        self.fits, self.known, self.coded = {}, {}, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts, as little-endian unsigned 32-bit integers."""
        cut = []
        for text in texts:
            chunks: list[str] = []
            for part in self.specials.split(text):
                if part in self.special:
                    chunks.append(part)
                else:
                    chunks += filter(None, SPACE.split(part)) if NOT_SPACE.search(part) else part.split()
            cut.append(chunks)
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        for token, i in self.special.items():
            self.known[token] = np.array([i], "<u4").tobytes()
        gc.disable()  # tries and lists of words have no cycles, and searching millions of them takes long
        try:
            self.learn(set().union(*cut) - self.known.keys())
        finally:
            gc.enable()
        return [b"".join([self.known[chunk] for chunk in chunks]) for chunks in cut]

    def decode(self, ids: bytes) -> str:
        """Tokens joined by spaces, special ones included; ids outside the vocabulary are left out."""
        return " ".join(filter(None, map(self.tokens.get, np.frombuffer(ids, "<u4").tolist())))


@lru_cache(maxsize=1)
def shared_tokenizer(description: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that the vocabulary is read once."""
    return WordTokenizer(description)


def encoded_batches(batches: Iterable[pa.RecordBatch], description: str) -> Iterator[pa.RecordBatch]:
    """The batches with the columns `token_ids` and `decoded`.

    Words are remembered until the last batch only: Spark keeps idle Python workers, and what they hold
    is missing from the memory of the stages that follow.
    """
    tokenizer = shared_tokenizer(description)
    try:
        for batch in sliced(batches):
            ids = tokenizer.encode([text or "" for text in batch.column("text").to_pylist()])
            columns = [*batch.columns, pa.array(ids, pa.binary()), pa.array(map(tokenizer.decode, ids), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "token_ids", "decoded"])
    finally:
        tokenizer.forget()


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """The documents with `token_ids` (little-endian unsigned 32-bit integers, as read by
    ``numpy.frombuffer(ids, "<u4")``) and `decoded`, the text that decoding them gives.

    NULL and empty texts have no tokens and decode to an empty text. Columns of those two names
    are replaced. The vocabulary file is read once, where the session runs.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        description = spark.sparkContext.broadcast(file.read())
    kept = documents.drop("token_ids", "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encoded_batches(batches, description.value)

    schema = StructType([*kept.schema, StructField("token_ids", BinaryType()), StructField("decoded", StringType())])
    return kept.mapInArrow(run, schema)
