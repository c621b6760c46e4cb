import hashlib
import os
import random
from itertools import count, islice

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridescope.llm import bpe


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.load_codec(path), Tokenizer.from_file(path)


def test_random_texts_equal_the_library(pair):
    codec, library = pair
    rng = random.Random(4)
    # Made-up texts with special tokens, cut-off characters, combining marks and other scripts.
    symbols = ["<|endoftext|>", "<|startoftext|>", "EVLERİ.", "the", "ing", " ", "\n", *"abcXYZİıßΣσςéŽ́̇각あ中ๅ🙂½²Ⅷ'.,;!?<|>-\t\xa0sdmt"]
    for _ in range(5000):
        text = "".join(rng.choices(symbols, k=rng.randint(0, 25)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert list(codec.encode(text)) == ids, text
        ids += rng.choices(range(library.get_vocab_size()), k=rng.randint(0, 9))
        assert "".join(codec.decode(ids, block=rng.randint(1, 9))) == library.decode(ids, skip_special_tokens=False)


def test_words_together_equal_the_library():
    codec = bpe.load_codec()
    library = Tokenizer.from_str(codec.tokenizer_json)
    rng = random.Random(9)
    # Made-up words, some with special tokens, white space beyond ASCII, or nothing.
    parts = ["<|endoftext|>", "EVLERİ.", "the", "ing", "aaa", "'s", *"abcXYZİıßΣσςéŽ́̇각あ中ๅ🙂½²Ⅷ'.,;!?<|>-\xa0\u2028\x1fsdmt"]
    words = ["".join(rng.choices(parts, k=rng.choice([0, 1, 2, 3, 4, 6, 30]))) for _ in range(20_000)]
    for size in (1, 7, 2000):
        for at in range(0, size * 10, size):
            some = words[at:at + size]
            ids, counts = codec.encode_words(some)
            want = [library.encode(word, add_special_tokens=False).ids for word in some]
            assert ids.tolist() == [i for found in want for i in found] and counts.tolist() == list(map(len, want))


def test_words_much_longer_than_the_window(pair):
    codec, library = pair
    rng = random.Random(6)
    for letters in ("a", "ab", "aehinorst", "abcdefghijklmnopqrstuvwxyz", "éèüß", "中国人民日本語"):
        word = "".join(rng.choices(letters, k=20_000))
        assert list(codec.encode(word)) == library.encode(word, add_special_tokens=False).ids


def test_small_merge_lists_with_short_windows():
    rng = random.Random(1)
    for _ in range(300):
        merges, made = [], list(range(3))
        for result in range(3, 3 + rng.randint(1, 12)):
            left, right = rng.choices(made, k=2)
            if (left, right) not in [m[:2] for m in merges]:
                merges.append((left, right, result))
                made.append(result)
        rules = bpe.Merges(merges)
        symbols = rng.choices(range(3), k=40 * rules.lookahead)
        assert list(rules.stream(symbols)) == [token for _, token in rules.merge(symbols)]
        word = np.sort(rng.choices(range(30), k=len(symbols)))
        tokens, _ = rules.merge_all(np.array(symbols, np.int64), word)
        parts = np.split(symbols, np.flatnonzero(np.diff(word)) + 1)
        assert tokens.tolist() == [token for part in parts for _, token in rules.merge(part.tolist())]


def test_tokens_of_an_endless_word_appear(pair):
    codec, _ = pair
    inside, _ = codec._symbols
    assert len(list(islice(codec.merges.stream(inside["abcdefgh"[i % 8]] for i in count()), 10_000))) == 10_000


def test_merges_out_of_order_are_refused():
    with pytest.raises(ValueError):
        bpe.Merges([(3, 0, 4), (1, 2, 3)])


def test_documents(spark, odd_documents, no_documents):
    codec = bpe.load_codec()
    library = Tokenizer.from_str(codec.tokenizer_json)
    got = {r.doc_id: r for r in bpe.decode_documents(bpe.encode_documents(odd_documents, codec), codec).collect()}
    assert len(got) == odd_documents.count()
    for row in odd_documents.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert got[row.doc_id].ids == ids and got[row.doc_id].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(no_documents, codec).isEmpty()


def test_round_trip_report(spark, scratch_dir):
    spark.createDataFrame([(1, "one Two"), (2, None)], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    one, none = bpe.document_round_trip(spark, scratch_dir).orderBy("doc_id").collect()
    library = Tokenizer.from_str(bpe.load_codec().tokenizer_json)
    ids = library.encode("one Two", add_special_tokens=False).ids
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert one == (1, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
    assert none == (2, 0, sha(""), sha(""))
