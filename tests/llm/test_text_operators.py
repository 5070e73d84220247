"""Corpus operators on small tables with odd rows, against brute force, the tokenizer library and round trips."""

from __future__ import annotations

import hashlib
import random

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from matterlens.llm import mixing, simhash
from matterlens.llm.fingerprints import block_digests, changed_paragraphs, likeness, root, word_pieces
from matterlens.llm.piece_codec import codec_digests, decode_documents, encode_documents
from matterlens.llm.pieces import default_model
from matterlens.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, source string, size string, row string"  # the last two clash with names used inside


def _documents(spark):
    """Invented texts: plain, empty, null, blank, long, repeated, and with characters that are no pieces."""
    rng = random.Random(5)
    parts = ["a", "b", " ", "  ", "▁", "\n", "\x00", "thing", "é", "́", "🎉", "漢", "\t", "!!", "7", "</s>", "<0x0A>", "The"]
    texts = ["", None, " ", "word", "word", "one two three four", "one  two three FOUR", "x" * 50_000, "long text " * 20_000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(60)]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "big", "r") for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, "one two three four", "s1", None, None)], SCHEMA


@pytest.fixture(scope="module")
def documents(spark):
    rows, schema = _documents(spark)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


def test_digests_equal_the_library(documents, library):
    got = codec_digests(documents, default_model()).collect()
    want = []
    for row in documents.collect():
        ids = library.encode(row.text or "", add_eos=True)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        want.append((row.doc_id, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids))))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_ids_and_texts_round_trip(documents, library):
    rows = decode_documents(encode_documents(documents, default_model()), default_model()).collect()
    for row in rows:
        assert row.token_ids == library.encode(row.text or "", add_eos=True)
        assert row.decoded_text == (row.text or "").replace("▁", " ")


def test_token_counts_equal_the_library(documents, library):
    got = count_tokens(documents, default_model(), limit=100).collect()
    want = []
    for row in documents.collect():
        n = len(library.encode(row.text or ""))
        want.append((row.doc_id, len((row.text or "").encode()), n, n > 100))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def _slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_against_all_pairs(spark, documents):
    got = simhash.near_duplicates(documents).collect()
    prints = [(r.doc_id, _slow_fingerprint(r.text)) for r in documents.collect()]
    group = {p: p for _, p in prints}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 2:
                group[top(a)] = top(b)
    smallest = {}
    for doc_id, p in prints:
        if doc_id is not None:
            smallest[top(p)] = min(doc_id, smallest.get(top(p), doc_id))
    assert sorted(map(tuple, got), key=str) == sorted(((i, f"{p:016x}", smallest[top(p)]) for i, p in prints), key=str)


def test_masks_cover_every_pair_of_bits():
    masks = simhash.covering_masks(2)
    assert all(any(not (m >> a & 1 or m >> b & 1) for m in masks) for a in range(64) for b in range(64))


def test_links_join_a_chain_of_close_fingerprints(spark):
    rng = random.Random(1)
    chain = [rng.getrandbits(64)]
    for _ in range(40):
        chain.append(chain[-1] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    values = [v - (1 << 64) if v >> 63 else v for v in {*chain, *(rng.getrandbits(64) for _ in range(40))}]
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    roots = {r.node: r.root for r in simhash.connected_components(links).collect()}
    near = {a: [b for b in values if b != a and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2] for a in values}
    assert all(roots[a] == roots[b] for a in near for b in near[a])
    assert set(roots) == {a for a in near if near[a]}


def test_mix_comes_near_targets(spark, documents):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0), ("d", 1000)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a is held at three times its size; the rest share 2980 words by weights 2, 3 and 1.
    assert targets == {"a": 30.0, "b": pytest.approx(2980 / 3), "c": pytest.approx(1490.0), "d": pytest.approx(2980 / 6), None: 0.0}
    many = spark.range(4000).selectExpr("id as doc_id", "concat('s', id % 2) as source", "repeat('w ', cast(id % 50 as int)) as text")
    rows = mixing.mix_report(many).toPandas()
    by_target = rows.groupby("target").taken.sum()
    assert all(abs(taken / target - 1) < 0.01 for target, taken in by_target.items())
    assert (rows.taken <= 3 * rows["size"]).all()
    report = mixing.mix_report(documents)
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns and report.count() == documents.count()
    assert mixed.count() == report.agg(F.sum("copies")).first()[0]


def test_fingerprints_tell_equal_texts_and_locate_edits(spark):
    rows = [("a. b\nc\n\nd", "a. b\nX\n\nd"), ("a", "a\nb"), ("a\n\nb", "a"), ("", None), ("a\n\n\nb", "a\n\nb")]
    df = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", *(block_digests(F.col(c)).alias(f"t{c}") for c in "ab"))
    got = df.select((root(F.col("ta")) == root(F.col("tb"))).alias("same"), likeness(F.col("ta"), F.col("tb")).alias("near"),
                    changed_paragraphs(F.col("ta"), F.col("tb")).alias("changed")).collect()
    assert [r.same for r in got] == [False, False, False, True, False]
    assert [r.near == 1 for r in got] == [False, False, False, True, False]
    assert [[tuple(c) for c in r.changed] for r in got[:4]] == [[(0, 1)], [(0, 1)], [(1, 0)], []]


def test_likeness_of_texts_without_marks(spark):
    rng = random.Random(8)
    # Invented texts: different words, one word repeated, other marks, no blanks.
    words = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(800)) for _ in range(2)]
    texts = [words[0], "word " * 800, "a-b_c/" * 700 + "* " * 300, words[0].replace(" ", "")]
    rows = [(t, t[:len(t) * 3 // 4] + words[1][:len(t) // 4], "new " + t, words[1]) for t in texts]
    leaves = spark.createDataFrame(rows, "a string, b string, c string, d string").select(*(block_digests(F.col(c)).alias(c) for c in "abcd"))
    got = leaves.select(*(likeness(F.col("a"), F.col(c)).alias(c) for c in "bcd")).collect()
    assert all(0.5 < r.b < 0.7 and r.d == 0 for r in got)
    assert all(0.9 < r.c < 1 for r in got[:2])


def test_empty_tables_give_empty_results(documents):
    none = documents.limit(0)
    for result in (codec_digests(none, default_model()), count_tokens(none, default_model()), simhash.near_duplicates(none),
                   mixing.mix_report(none), mixing.mix_documents(none), encode_documents(none, default_model())):
        assert result.count() == 0


def test_short_texts_stay_like_their_edited_form(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice("abcdefgh  ") for _ in range(n)) for n in range(20, 700, 9)] + ["x" * 20, "ab" * 200]
    rows = [(t, t[:len(t) - len(t) // 4] + "Z" * (len(t) // 4), "Q" * len(t)) for t in texts]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    like = lambda x, y: likeness(*(block_digests(F.col(c)) for c in (x, y)), *(word_pieces(F.col(c)) for c in (x, y)))
    for row, near, far, same in df.select("a", like("a", "b"), like("a", "c"), like("a", "a")).collect():
        assert near > 0.25 and far == 0 and same == 1, row


def test_memory_for_long_words_stays_level():
    from matterlens.llm import piece_codec, pieces

    codec = piece_codec.PieceCodec(pieces.Vocabulary.load(default_model()))
    rng = random.Random(3)
    for _ in range(50):
        codec.digest("".join(rng.choice("abcde") for _ in range(2000)) + " word")
    assert sum(map(len, codec._chunks)) < 100


def test_blocks_of_long_words_compose_to_the_whole(library):
    from matterlens.llm import pieces, token_counts

    transducer = token_counts.TokenTransducer(pieces.Vocabulary.load(default_model()))
    rng = random.Random(6)
    # Invented words far longer than a block: few letters, one letter, repeated stretches, characters that are no pieces.
    stretch = "".join(rng.choices("theing", k=192))
    texts = ["".join(rng.choices(letters, k=rng.randint(60, 3000))) for letters in ("ab", "aeinrst", "é漢🎉x", "=-_", "a") for _ in range(8)]
    for text in [*texts, stretch * 50]:
        assert transducer.count(pieces.BLANK + text) == len(library.encode(text))
        cut = rng.randrange(len(text))
        middle, first = transducer.read(text[:cut], transducer.start)
        end, second = transducer.read(text[cut:], middle)
        assert (end, first + second) == transducer.read(text, transducer.start)
    known = len(transducer.maps)
    assert transducer.count(pieces.BLANK + stretch * 500) == len(library.encode(stretch * 500))
    assert len(transducer.maps) <= known + 3
