"""Text operators against plain Python versions, on small rows made up for these tests."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from syllabus.llm.bitmaps import BITS
from syllabus.llm.chats import format_chats
from syllabus.llm.language import fit_languages, keep_known_languages, predict_languages
from syllabus.llm.mixing import mix_sources, take_mix
from syllabus.llm.packing import pack_documents, piece_lengths
from syllabus.llm.passages import _bits_for, remove_repeated_passages
from syllabus.llm.similar import keep_one_of_each, similar_components
from syllabus.llm.storage import limit_batches

SCHEMA = "doc_id long, text string, lang string, source string, size long, cuts string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random words with exact and near copies, shared passages, and odd texts."""
    rng = random.Random(3)
    words = [f"w{i}é" if i % 7 else f"W{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "one", "one two three", "ONE two  three", " wide", "x" * 3000]
    passage = " ".join(rng.choices(words, k=60))
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(40, 160))
        texts += [" ".join(base), "\n".join(base)]
        for changes in (1, 2, 4):
            near = list(base)
            for _ in range(changes):
                near[rng.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
        texts.append(" ".join(rng.choices(words, k=20)) + f"\n {passage} \n" + " ".join(rng.choices(words, k=20)))
    texts.append(" ".join(rng.choices(words, k=30_000)))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like those that the operators use inside.
    rows = [(i, text, "en", f"s{i % 4}" if i % 9 else None, 7, "x") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows + rows[20:22], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_held_by_earlier_documents_are_cut(docs):
    words = {row.doc_id: WORD.findall(row.text or "") for row in docs.collect()}
    first: dict[tuple[str, ...], int] = {}
    for doc in sorted(words):
        for at in range(len(words[doc]) - 49):
            first.setdefault(tuple(words[doc][at : at + 50]), doc)
    for sketch_bits in (26, 8):
        for row in remove_repeated_passages(docs, sketch_bits=sketch_bits).collect():
            own = words[row.doc_id]
            gone = {at + i for at in range(len(own) - 49) if first[tuple(own[at : at + 50])] < row.doc_id for i in range(50)}
            assert (row.n_words, row.n_removed) == (len(own), len(gone))
            assert WORD.findall(row.text or "") == [word for i, word in enumerate(own) if i not in gone]


def test_components_equal_those_of_all_pairs(docs):
    sets = {}
    for row in docs.collect():
        own = WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), row.text or ""))
        sets[row.doc_id] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    label = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((label[a], label[b]))
                label = {doc: low if of == high else of for doc, of in label.items()}
    found = similar_components(docs).collect()
    assert len(found) == docs.count()
    assert all((row.n_shingles, row.component_id) == (len(sets[row.doc_id]), label[row.doc_id]) for row in found)
    docs = docs.withColumn("kept_id", F.lit("x"))
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == set(label.values())


def test_ids_that_share_a_hash_are_told_apart(spark):
    place = F.xxhash64("id").bitwiseAND(F.lit((1 << BITS) - 1))
    shared = spark.range(100, 60_000).groupBy(place.alias("place")).agg(F.sort_array(F.collect_list("id")).alias("ids")).where("size(ids) > 1")
    one, other = shared.first()["ids"][:2]
    copied, lone = "a b c d e f g", "h i j k l m n"
    rows = [(1, copied), (other, copied), (one, lone), (None, copied), (None, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((row.doc_id or 0, row.text or "") for row in kept) == [(0, ""), (0, copied), (1, copied), (one, lone)]


def test_pieces_join_to_the_ids_of_the_public_tokenizer(docs, spark):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    added = ["<|endoftext|>", "One text. <|endoftext|>\n\n Another<|endoftext|><|endoftext|>  end", "<|endoftext| >", "a" + " " * 1_200_000 + "b<|endoftext|>", "\n" * 1_200_000]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(added, 10_000)), "doc_id long, text string"))
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    pieces = defaultdict(dict)
    rows = pack_documents(docs).collect()
    for row in rows:
        pieces[row.doc_id][row.start] = np.frombuffer(row.ids, "<u4").tolist()
        assert row.length == len(pieces[row.doc_id][row.start]) <= 2048 and row.length & (row.length - 1) == 0
    assert len({row.sequence_id for row in rows}) == len(rows)
    for doc, text in texts.items():
        joined = [token for start in sorted(pieces[doc]) for token in pieces[doc][start]]
        assert joined == plain.encode(text, add_special_tokens=False).ids + [1]
    assert piece_lengths(5000, 2048) == [2048, 2048, 512, 256, 128, 8]


def test_sources_come_near_their_targets(docs, spark):
    even = spark.range(4000).selectExpr("id doc_id", "repeat('word ', 5 + int(id % 7)) text", "if(id % 3 = 0, 'big', concat('s', id % 5)) source")
    rows = mix_sources(even).select("row.source", "size", "source_size", "target", "copies").collect()
    taken = defaultdict(int)
    for row in rows:
        taken[row.source] += row.size * row.copies
        assert 0 <= row.copies <= 3
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert all(abs(taken[source] - target) <= 40 and target <= 3 * size for source, target, size in {(r.source, r.target, r.source_size) for r in rows})
    again = mix_sources(docs.repartition(3)).select("row.doc_id", "copies")
    assert again.exceptAll(mix_sources(docs).select("row.doc_id", "copies")).isEmpty()
    assert take_mix(docs).columns == docs.columns


def test_language_of_texts_never_seen(spark):
    # Made-up languages: each has its own syllables.
    rng = random.Random(5)
    syllables = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "er", "ein"], "cc": ["él", "oux", "ien", "que"]}
    text = {lang: lambda parts=parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(30)) for lang, parts in syllables.items()}
    learn = [(text[lang](), lang) for lang in syllables for _ in range(30)] + [(None, "aa"), ("", "bb"), ("text", None)]
    model = fit_languages(spark.createDataFrame(learn, "text string, lang string"))
    asked = [(lang, text[lang]()) for lang in syllables for _ in range(20)] + [("und", None), ("und", "12 !?"), ("und", "")]
    found = predict_languages(spark.createDataFrame(asked, "wanted string, text string"), model, ["wanted"]).collect()
    assert all(row.wanted == row.lang_pred and 0 <= row.score <= 1 for row in found)


def test_documents_stay_where_no_language_is_known(spark):
    rows = [(1, "some text", None), (2, "12 !?", None), (3, None, None), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, keep_known_languages(docs).collect())) == [rows[0], rows[3]]
    named = spark.createDataFrame([*rows, (5, "more text", "en")], docs.schema)
    assert sorted(map(tuple, keep_known_languages(named).collect())) == [(1, "some text", "en"), (4, "é", "en"), (5, "more text", "en")]


def test_only_conversations_that_none_continues_are_rendered(spark):
    # Chat turns made up for this test.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    rows = [(conv, turn, *talk[turn]) for conv, length in ((1, 1), (2, 3), (3, 2), (4, 3)) for turn in range(length)]
    rows += [(5, 0, "user", "hi there"), (5, 0, "user", "hi there"), (None, 0, "user", "lost"), (6, None, None, "odd")]
    found = {row.conv_id: row for row in format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {conv: row.n_turns for conv, row in found.items()} == {2: 3, 5: 1, 6: 1}
    assert found[2].text == "<|user|>\nhi\n<|end|>\n<|assistant|>\nhello\n<|end|>\n<|user|>\n\n<|end|>\n"


def test_empty_tables(empty, spark):
    for result in (remove_repeated_passages(empty), similar_components(empty), pack_documents(empty), mix_sources(empty), keep_known_languages(empty)):
        assert result.isEmpty()
    assert format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()


def test_digest_of_kept_words(spark):
    from syllabus.llm.passages import kept_digest

    row = spark.createDataFrame([(" a\té  b\n",)], "text string").select(kept_digest(F.col("text"))).first()
    assert row[0] == hashlib.sha256("a é b".encode()).hexdigest()


def test_batches_are_limited_unless_the_session_says_otherwise(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(setting)
    limit_batches(spark)
    texts = spark.range(0, 9000, 1, 1).select(F.repeat(F.lit("word "), 1000).alias("text"))
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [batch.nbytes]}) for batch in batches), "size long").collect()
    assert len(sizes) > 4 and max(row.size for row in sizes) < 9 << 20
    spark.conf.set(setting, "1MB")
    limit_batches(spark)
    assert spark.conf.get(setting) == "1MB"
    spark.conf.unset(setting)


def test_passage_sketch_grows_with_the_texts():
    assert [_bits_for(size) for size in (0, 10**8, 6 * 10**9, 10**12)] == [26, 26, 29, 30]
