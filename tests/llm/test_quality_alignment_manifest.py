"""Quality rules, alignment of tokenizers and the Merkle manifest against plain versions, on rows made up for these tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from syllabus.llm import manifest
from syllabus.llm.alignment import align_tokens, score_links, text_parts
from syllabus.llm.quality import BASE_RULES, RULES, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    words = ["the", "of", "und", "naïve", "x#y", "$5", "😀", "wide", "ab c", "Zoë,", "antidisestablishment"]
    texts = [None, "", " \n\t", "one", "a b c a b c", "a a a a", "same line\nsame line\n \n\nsame line\r", "x" * 5000]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(30)]
    texts += ["\n".join(rng.choices([" ".join(rng.choices(words, k=4)) for _ in range(6)], k=20)) for _ in range(10)]
    return texts + [" ".join(rng.choices(words, k=60_000))]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns are named like those that the operators use inside.
    rows = [(i, text, ["en", "fr", None, "de", "en", "en"][i % 6], f"s{i % 3}", i if i % 4 else None, 1, "z") for i, text in enumerate(made_up_texts())]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row int, node string"
    return spark.createDataFrame(rows + rows[9:11], schema).repartition(5)


@pytest.fixture(scope="module")
def empty(docs, spark):
    return spark.createDataFrame([], docs.schema)


def test_counts_equal_those_of_a_plain_version(docs, empty):
    found = judge_quality(docs).collect()
    assert len(found) == docs.count()
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    for row in found:
        words, lines = WORD.findall(texts[row.doc_id]), [line for line in texts[row.doc_id].split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(3)}
        symbols = sum(map("".join(words).count, "#*$%&|<>"))
        wanted = (len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row)[1:7] == wanted
        assert bool(row.base_failed) == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert row.kept == (not row.base_failed and not row.failed)
    assert judge_quality(empty).isEmpty()


def test_each_rule_rejects_what_it_names(spark):
    plain = " ".join(f"the w{i} of" for i in range(40))
    texts = {
        "too_few_words": "too short",
        "repeated_words": "the same old words " * 30,
        "word_length": " ".join(f"the{'y' * 40}{i}" for i in range(20)) + " of" * 2 + " a",
        "symbols": " ".join(f"the #{i} of" for i in range(40)),
        "repeated_lines": "\n".join(["of it", "by us"] * 20 + [plain]),
        "no_stop_words": " ".join(f"w{i}" for i in range(80)),
    }
    rows = list(enumerate([*texts.values(), plain]))
    found = {row.doc_id: row for row in judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(texts) == {rule[0] for rule in BASE_RULES + RULES}
    assert all(rule in found[i].base_failed + found[i].failed for i, rule in enumerate(texts))
    assert found[len(texts)].kept


def plain_alignment(text, tokenizer, pieces):
    """Groups of ids that end at the same byte, found token by token."""
    codes = [*range(33, 127), *range(161, 173), *range(174, 256)]
    codes += [byte for byte in range(256) if byte not in codes]
    letters = {chr(code if i < 188 else 256 + i - 188): code for i, code in enumerate(codes)}
    ids_a, ids_b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    bytes_a = [bytes(letters[letter] for letter in tokenizer.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
        return []
    ends, groups = [], []
    for ids, texts in ((ids_a, bytes_a), (ids_b, bytes_b)):
        at, stops = 0, []
        for token, size in zip(ids, map(len, texts)):
            at += size
            stops.append((at, token))
        ends.append(stops)
    shared = sorted({at for at, _ in ends[0]} & {at for at, _ in ends[1]})
    start = 0
    for stop in shared:
        groups.append(tuple([token for at, token in side if start < at <= stop] for side in ends))
        start = stop
    return groups


def test_links_equal_those_of_a_plain_version(docs, empty, spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    odd = ["a ▁ b", "<|endoftext|> </s> <0x41>", "  two  spaces ", "　wide　", "👩‍👩‍👧 ñandú ｆｕｌｌ", "한국어 텍스트", "a\x00b"]
    texts = docs.where(F.length("text") < 2000).select("doc_id", "text").union(spark.createDataFrame(list(enumerate([*odd, None], 900)), "doc_id long, text string"))
    groups, links, often = {}, {}, Counter()
    for row in texts.collect():
        groups[row.doc_id] = plain_alignment(row.text or "", tokenizer, pieces)
        links[row.doc_id] = Counter((a, b) for side_a, side_b in groups[row.doc_id] for a in side_a for b in side_b)
        often.update(links[row.doc_id].keys())
    most = defaultdict(int)
    for (a, _), count in often.items():
        most[a] = max(most[a], count)
    for frequent in (5, 1 << 19):
        found = score_links(align_tokens(texts), frequent).collect()
        assert len(found) == texts.count()
        for row in found:
            own, pairs = groups[row.doc_id], links[row.doc_id]
            assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
            assert (row.n_a, row.n_b, row.n_groups) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own))
            best = sum(times for (a, b), times in pairs.items() if often[a, b] == most[a])
            assert (row.n_links, row.n_best, row.count_sum) == (sum(pairs.values()), best, sum(times * often[pair] for pair, times in pairs.items()))
    assert score_links(align_tokens(empty)).isEmpty()


def test_parts_of_a_long_text_join_to_it():
    text = "one two  three, four\n five six"
    parts = list(text_parts(text, 4))
    assert " ".join(parts) == text and len(parts) == 2
    assert list(text_parts("x" * 50, 4)) == ["x" * 50] and list(text_parts("")) == []


def test_proofs_lead_to_the_root_of_a_plain_tree(docs, empty, monkeypatch):
    def digest(*parts):
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    def root_of(nodes):
        while len(nodes) > 1:
            nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        return nodes[0]

    columns = ("doc_id", "source", "lang", "n_chars", "text")
    leaves = docs.withColumn("leaf", manifest.leaf_digest(*[F.col(name) for name in columns]))
    groups = defaultdict(list)
    for row in docs.collect():
        values = ["-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}" for name in columns]
        groups[row.lang].append((row.doc_id, digest(*values)))
    roots = {lang: root_of([leaf for _, leaf in sorted(rows)]) for lang, rows in groups.items()}
    root = root_of([roots[lang] for lang in sorted(roots, key=lambda lang: (lang is not None, lang))])
    for digits in (2, 10):
        monkeypatch.setattr(manifest, "BLOCK_DIGITS", digits)
        found = manifest.merkle_manifest(leaves, "lang", "doc_id").withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("proof"))).collect()
        assert sorted((row.lang or "", row.doc_id, row.leaf) for row in found) == sorted((lang or "", *row) for lang, rows in groups.items() for row in rows)
        assert all((row.subroot, row.root, row.folded) == (roots[row.lang], root, root) for row in found)
    assert manifest.merkle_manifest(empty.withColumn("leaf", F.lit("x")), "lang", "doc_id").isEmpty()
