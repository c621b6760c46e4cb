"""Byte pair encoding as a stream: tokens leave as soon as nothing that follows can change them.

Merges are applied in the order of their ranks, so what follows a token can change it only through a chain of
merges of rising rank. The merge list bounds how many bytes such a chain spans: its lookahead. The encoder reads
a window of a few lookaheads, merges it, passes on the tokens that lie a lookahead before its end, and goes on
with the rest. A word of any length takes the same memory. Decoding is a stream as well: a character that
tokens cut apart is held back until its last byte.
"""

from __future__ import annotations

import codecs
import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridescope.llm.word_ids import WordIds, slices


class Merges:
    """A ranked merge list. Symbols and tokens are numbers, and each merge is ``left, right, result``."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self.ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
        self.results = [result for _, _, result in merges]
        self._results = np.array(self.results, np.int64)
        self.lookahead = self._lookahead(merges)
        keys = np.array([left << 32 | right for left, right, _ in merges], np.int64)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]

    @staticmethod
    def _lookahead(merges: list[tuple[int, int, int]]) -> int:
        """How many symbols from its start on can decide whether a token stays as it is.

        Goes through the merges by rank. A merge joins two neighbours where both are still there, so afterwards
        each of them, and the result, depends on all that either had depended on.
        """
        made, size, reach = {result for _, _, result in merges}, {}, {}
        for left, right, result in merges:
            for part in (left, right):
                if part not in size:
                    if part in made:
                        raise ValueError("A merge comes before the one that makes its parts.")
                    size[part] = reach[part] = 1
            both = max(reach[left], size[left] + reach[right])
            reach[right] = max(reach[right], reach[left] - size[left])
            size[result], reach[left], reach[result] = size[left] + size[right], both, both
        return max(reach.values(), default=1)

    def merge(self, symbols: list[int]) -> list[tuple[int, int]]:
        """The tokens of ``symbols``, each with the place of its first symbol."""
        tokens, end = list(symbols), len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        ranks = self.ranks
        open_ = [(ranks[pair], at) for at, pair in enumerate(zip(tokens, tokens[1:])) if pair in ranks]
        heapq.heapify(open_)
        while open_:
            rank, at = heapq.heappop(open_)
            right = after[at]
            # Either part may have gone into another merge since.
            if right == end or ranks.get((tokens[at], tokens[right])) != rank:
                continue
            tokens[at], tokens[right], after[at] = self.results[rank], -1, after[right]
            if after[at] < end:
                before[after[at]] = at
                if (new := ranks.get((tokens[at], tokens[after[at]]))) is not None:
                    heapq.heappush(open_, (new, at))
            if before[at] >= 0 and (new := ranks.get((tokens[before[at]], tokens[at]))) is not None:
                heapq.heappush(open_, (new, before[at]))
        return [(at, token) for at, token in enumerate(tokens) if token >= 0]

    def _rank_all(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or the number of merges where it has none."""
        if not len(self._keys):
            return np.zeros(len(left), np.int64)
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], len(self._keys))

    def merge_all(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of many short words at once, and the word of each.

        ``word`` numbers the words, in order, for each symbol. Each turn makes the next merge of every word.
        """
        done, none = [], len(self._keys)
        place = np.arange(len(symbols))
        rank = np.append(np.where(word[1:] == word[:-1], self._rank_all(symbols[:-1], symbols[1:]), none), none)[:len(symbols)]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            # Of equal ranks the first goes first.
            first = np.minimum.reduceat(rank * len(symbols) + np.arange(len(symbols)), starts)
            best, at = np.divmod(first, len(symbols))
            sizes = np.diff(np.append(starts, len(symbols)))
            ready = np.repeat(best == none, sizes)
            done.append((place[ready], symbols[ready], word[ready]))
            at = at[best < none]
            symbols[at] = self._results[rank[at]]
            ready[at + 1] = True
            at = at - np.cumsum(ready)[at]
            place, symbols, word, rank = (x[~ready] for x in (place, symbols, word, rank))
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(symbols) - 1)
                same = (right > left) & (word[right] == word[left])
                rank[left] = np.where(same, self._rank_all(symbols[left], symbols[right]), none)
        place, symbols, word = map(np.concatenate, zip(*done)) if done else (place, symbols, word)
        order = np.argsort(place)
        return symbols[order], word[order]

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """The tokens of one word, each as soon as it is certain."""
        symbols, window, held = iter(symbols), 4 * self.lookahead, []
        while True:
            held += islice(symbols, window - len(held))
            found = self.merge(held)
            if len(held) < window:
                yield from (token for _, token in found)
                return
            certain = [pair for pair in found if pair[0] + self.lookahead <= window]
            # The last of them stays, as the start of the next window.
            yield from (token for _, token in certain[:-1])
            del held[:certain[-1][0]]


def byte_symbols() -> list[str]:
    """The character that stands for each byte in vocabularies: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@dataclass
class Codec:
    """Encodes and decodes as the tokenizers library does, from the content of one of its byte-level BPE files.

    The library normalises texts and splits them into words; the merges are done here. Nothing is added to a
    text, and the names of special tokens in it become those tokens.
    """

    tokenizer_json: str

    def __post_init__(self):
        model = json.loads(self.tokenizer_json)["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("Only plain byte-level BPE is known.")

    @cached_property
    def _file(self) -> dict:
        return json.loads(self.tokenizer_json)

    @cached_property
    def _library(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.tokenizer_json)

    @cached_property
    def merges(self) -> Merges:
        vocab = self._file["model"]["vocab"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in self._file["model"]["merges"]]
        return Merges([(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs])

    @cached_property
    def _symbols(self) -> tuple[dict[str, int], dict[str, int]]:
        """Numbers of single bytes inside a word and at its end."""
        vocab, suffix = self._file["model"]["vocab"], self._file["model"].get("end_of_word_suffix") or ""
        return {c: vocab[c] for c in byte_symbols()}, {c: vocab[c + suffix] for c in byte_symbols()}

    @cached_property
    def _special(self) -> tuple[re.Pattern, dict[str, int]]:
        ids = {token["content"]: token["id"] for token in self._file["added_tokens"]}
        names = sorted(ids, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, names))})" if names else r"(?!)()"), ids

    def encode(self, text: str) -> Iterator[int]:
        """The ids of ``text``."""
        pattern, special = self._special
        inside, last = self._symbols
        normalizer, splitter = self._library.normalizer, self._library.pre_tokenizer
        for part in pattern.split(text) if pattern.search(text) else [text]:
            if part in special:
                yield special[part]
                continue
            for word, _ in splitter.pre_tokenize_str(normalizer.normalize_str(part) if normalizer else part):
                if word:
                    yield from self.merges.stream(last[c] if at == len(word) else inside[c] for at, c in enumerate(word, 1))

    @cached_property
    def _symbol_table(self) -> np.ndarray:
        """Numbers of byte symbols by character, inside words and at their ends."""
        table = np.zeros((2, 512), np.int64)
        for row, numbers in zip(table, self._symbols):
            row[list(map(ord, numbers))] = list(numbers.values())
        return table

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words``, and how many each has.

        Short words are normalised, split and merged together. Long ones, and any with special tokens or white
        space, go through the stream one by one.
        """
        pattern, normalizer = self._special[0], self._library.normalizer
        odd = [at for at, word in enumerate(words) if len(word) > 24 or not word or pattern.search(word) or re.search(r"\s", word)]
        plain = np.delete(np.arange(len(words)), odd)
        text = " ".join([words[at] for at in plain])
        text = normalizer.normalize_str(text) if normalizer else text
        ends = np.cumsum([len(word) + 1 for word in text.split(" ")])
        pieces = self._library.pre_tokenizer.pre_tokenize_str(text)
        lengths = np.array([len(piece) for piece, _ in pieces], np.int64)
        owner = plain[np.searchsorted(ends, [start for _, (start, _) in pieces], "right")] if pieces and len(plain) else plain[:0]
        characters = np.frombuffer("".join([piece for piece, _ in pieces]).encode("utf-32-le"), np.uint32)
        inside, last = self._symbol_table
        symbols, final = inside[characters], np.cumsum(lengths) - 1
        symbols[final] = last[characters[final]]
        ids, piece = self.merges.merge_all(symbols, np.repeat(np.arange(len(pieces)), lengths))
        streamed = [list(self.encode(words[at])) for at in odd]
        ids = np.concatenate([ids, *[np.array(found, np.int64) for found in streamed]])
        word = np.concatenate([owner[piece], np.repeat(np.array(odd, np.int64), list(map(len, streamed)))])
        return ids[np.argsort(word, kind="stable")].astype(np.int32), np.bincount(word, minlength=len(words))

    @cached_property
    def words(self) -> WordIds:
        """A table of words that all tasks of a worker share."""
        return WordIds(self.encode_words)

    @cached_property
    def _pieces(self) -> tuple[list[bytes | None], bytes]:
        """The bytes of each token, and what stands between two: a file without a decoder sets tokens apart."""
        joined = (self._file.get("decoder") or {}).get("type") == "ByteLevel"
        if not joined and self._file.get("decoder"):
            raise ValueError("This decoder is not known.")
        byte = {c: b for b, c in enumerate(byte_symbols())}
        names = self._file["model"]["vocab"] | self._special[1]
        pieces: list[bytes | None] = [None] * (max(names.values()) + 1)
        for name, number in names.items():
            pieces[number] = bytes(byte[c] for c in name) if joined and all(c in byte for c in name) else name.encode()
        return pieces, b"" if joined else b" "

    def decode(self, ids: Iterable[int], block: int = 50_000) -> Iterator[str]:
        """The text of ``ids`` in parts. Bytes that are no character become U+FFFD, unknown ids nothing."""
        pieces, between = self._pieces
        state, ids, first = codecs.getincrementaldecoder("utf-8")("replace"), iter(ids), True
        while some := list(islice(ids, block)):
            known = [pieces[i] for i in some if i < len(pieces) and pieces[i] is not None]
            if known:
                yield state.decode((b"" if first else between) + between.join(known))
                first = False
        yield state.decode(b"", final=True)


def load_codec(tokenizer_file: str | None = None) -> Codec:
    """The codec of a tokenizer file, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return Codec(file.read())


def encode_documents(docs: DataFrame, codec: Codec, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the token ``ids`` of every row's text; none for a null or empty one.

    The codec's splitter must drop white space, since texts are looked up word by word. Repeated rows stay, and
    other columns are not looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def encode(batches):
        for batch in batches:
            start = 0
            for texts in slices(batch.column(1)):
                ids, ends = shared.value.words.encode_texts(texts)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), lists], names=["id", "ids"])
                start += len(texts)

    return docs.select(id_col, text_col).mapInArrow(encode, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(tokens: DataFrame, codec: Codec, ids_col: str = "ids") -> DataFrame:
    """The rows of ``tokens``, all columns as they are, and the ``decoded`` text of their ids; null ids stay null."""
    shared = tokens.sparkSession.sparkContext.broadcast(codec)
    at = tokens.columns.index(ids_col)

    def decode(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                texts = [None if not ids.is_valid else "".join(shared.value.decode(ids.values.to_numpy().tolist()))
                         for ids in some.column(at)]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], names=[*some.schema.names, "decoded"])

    return tokens.mapInArrow(decode, T.StructType([*tokens.schema.fields, T.StructField("decoded", T.StringType())]))


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: ``n_tokens``, and checksums of its ids and of the decoded text."""
    codec = load_codec()
    tokens = encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), codec)
    return decode_documents(tokens, codec).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
