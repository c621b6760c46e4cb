import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ridescope.llm import token_files
from ridescope.llm.word_ids import WordIds


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_files_hold_the_ids_of_every_text(odd_documents, tokenizer):
    got = sorted(token_files.tokenize_documents(odd_documents).collect())
    want, start = [], 0
    for doc_id, text in sorted((r.doc_id, r.text) for r in odd_documents.collect()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == want


def test_words_in_turn_equal_whole_texts(tokenizer):
    shared = token_files.SharedTokenizer(tokenizer.to_str())
    # Made-up texts with contractions, special tokens, combining marks and other scripts.
    texts = ["don't 's can't' (x)'s it's. we're\" ok'!'s", "a<|endoftext|>b. A<|ENDOFTEXT|> <|endoftext|>", "é. x…. ».", "", None, "EVLERİ. evleri\u0307. E\u0301.",
             "İstanbul. ΣΣ. 你好. क्ष. Ⅷ. ½! a\x85b\u3000c\x1fd", "12.5% of 7,000 words ...", " \n "]
    rng = random.Random(2)
    symbols = "abcXYZİıßΣσςéŽ\u0301\u0307\u0323가각あア中ๅ🙂½²Ⅷ٣'.,;!?<|>- \n\t\xa0\u2028'sdmt"
    texts += ["".join(rng.choices(symbols, k=rng.randint(0, 25))) for _ in range(30_000)]
    want = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    for limit in (80_000_000, 1000):
        shared.words.limit = limit
        ids, ends = shared.words.encode_texts(pa.array(texts).slice(0), block=997)
        assert [part.tolist() for part in np.split(ids, ends)[:-1]] == want


def test_frequent_words_stay_known():
    learned = []

    def encode(words):
        learned.extend(words)
        return np.array([len(word) for word in words], np.int32), np.ones(len(words), np.int64)

    words = WordIds(encode, limit=5000)
    for n in range(100):
        ids, ends = words.encode_texts(pa.array([f"often {'x' * n}-{n} {n}-seldom", "often"]))
        assert ids.tolist() == [5, n + 1 + len(str(n)), 7 + len(str(n)), 5] and ends.tolist() == [3, 4]
    assert learned.count("often") == 1 and len(words.words) < 200


def test_looking_up_words_takes_little_memory():
    words = WordIds(lambda words: (np.zeros(2 * len(words), np.int32), np.full(len(words), 2)))
    texts = pa.array([" ".join(["some of the words"] * 1000)] * 400)
    tracemalloc.start()
    ids, ends = words.encode_texts(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(ids) == 2 * 1_600_000 and ends[-1] == len(ids)
    assert peak < 8 * texts.nbytes


def test_slices_hold_all_texts():
    texts = pa.array(["x" * n if n else None for n in (0, 3, 50, 1, 1, 0, 9, 0)] * 3).slice(1, 20)
    assert pa.concat_arrays(token_files.slices(texts, 10)) == texts and max(map(len, token_files.slices(texts, 10))) > 1


def test_repeated_and_missing_ids_keep_their_rows(spark, tokenizer):
    docs = spark.createDataFrame([(5, "one two"), (5, "three"), (None, "four"), (-1, None)], "doc_id long, text string")
    got = token_files.tokenize_documents(docs).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, -1, 5, 5]
    assert got[-1].start + got[-1].n_tokens == sum(r.n_tokens for r in got)


def test_no_documents(no_documents):
    assert token_files.tokenize_documents(no_documents).isEmpty()


def test_wide_vocabularies_get_wider_numbers():
    assert token_files.id_type(1 << 16) == "<u2" and token_files.id_type((1 << 16) + 1) == "<u4"
