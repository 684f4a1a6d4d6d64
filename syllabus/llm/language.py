"""Language identification with string kernels.

A text is described by which byte sequences of one to three bytes occur in it
(a blended-spectrum presence kernel). A few landmark texts for each language span
the kernel's space (Nyström method); one-versus-rest kernel ridge regression is
fitted there on a bounded sample. As the kernel is an inner product of presence
vectors, landmarks and coefficients fold into one weight for each sequence and
language, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syllabus.llm.storage import limit_batches
from syllabus.llm.words import text_batches
from syllabus.session import checkpoint_root

#: Texts of each language that the model learns from, and how many of them are landmarks.
LEARN_TEXTS = 1000
LANDMARK_TEXTS = 40
RIDGE = 1e-3
#: Turns ridge scores, which are about one apart, into probabilities.
SHARPNESS = 4.0
UNKNOWN = "und"
_CODES = (1 << 24) + (1 << 16) + (1 << 8)
_ROWS_AT_ONCE = 64

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = [code if chr(code).isalpha() else 32 for code in range(128)]


@dataclass
class LanguageModel:
    """Languages, the byte sequences that landmarks hold, and a weight for each of both."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def fit_languages(labelled: DataFrame, learn_texts: int = LEARN_TEXTS, landmark_texts: int = LANDMARK_TEXTS) -> LanguageModel:
    """Learn from up to ``learn_texts`` texts of each ``lang``, chosen by a hash of the text.

    ``labelled`` has ``text`` and ``lang``; rows without either, or without a letter,
    are left out. Nothing to learn from gives a model without languages.
    """
    checkpoint_root(labelled.sparkSession)
    limit_batches(labelled.sparkSession)
    labelled = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Copies of one text count once.
    hashed = labelled.withColumn("turn", F.xxhash64("text"))
    turns = hashed.select("lang", "turn").distinct().withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("turn")))
    chosen = turns.where(F.col("place") <= learn_texts).groupBy("lang").agg(F.max("turn").alias("last"), F.max(F.when(F.col("place") <= landmark_texts, F.col("turn"))).alias("landmark"))
    # One row for each language.
    sample = hashed.join(F.broadcast(chosen), "lang").where("turn <= last").dropDuplicates(["lang", "turn"]).checkpoint()
    found = sample.where("turn <= landmark").select("lang", "text").mapInArrow(_landmark_codes, "lang string, codes array<int>").toArrow().to_pylist()
    found.sort(key=lambda row: (row["lang"], row["codes"]))
    if not found:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32), np.zeros(0, np.float32))
    codes = np.unique(np.concatenate([row["codes"] for row in found]))
    presence = np.zeros((len(found), len(codes)), np.float32)
    for row, landmark in zip(presence, found):
        row[np.searchsorted(codes, landmark["codes"])] = 1
    presence /= np.sqrt(presence.sum(axis=1, keepdims=True))
    near = LanguageModel([], codes, presence.T.copy(), np.zeros(len(found), np.float32))
    learned = sample.select("lang", "text").mapInArrow(_kernel_rows(near), "lang string, kernel array<float>").toArrow().to_pylist()
    languages = sorted({row["lang"] for row in learned})
    kernel = np.array([row["kernel"] for row in learned], np.float64)
    wanted = np.array([[1.0 if row["lang"] == name else -1.0 for name in languages] for row in learned])
    scale, axes = np.linalg.eigh((presence @ presence.T).astype(np.float64))
    usable = scale > 1e-6 * scale.max()
    to_space = axes[:, usable] / np.sqrt(scale[usable])
    features = kernel @ to_space
    # Every language weighs the same, however many texts it has.
    each = np.array([1 / np.count_nonzero(wanted[:, languages.index(row["lang"])] > 0) for row in learned])[:, None]
    each /= each.sum()
    middle, base = (each * features).sum(axis=0), (each * wanted).sum(axis=0)
    centred = features - middle
    solved = np.linalg.solve(centred.T @ (each * centred) + RIDGE * np.eye(len(middle)), centred.T @ (each * (wanted - base)))
    return LanguageModel(languages, codes, (presence.T @ (to_space @ solved)).astype(np.float32), (base - middle @ solved).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel, others: list[Column | str]) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of each whole ``text``, after the columns ``others``.

    A text that is null or has no letter is ``und`` with score 0; so is every text
    if the model has no languages.
    """
    kept = docs.select(*others).schema
    names = list(kept.names)
    rows = docs.select(*others, F.col("text").alias("text"))
    return rows.mapInArrow(_predict(model, names), kept.add("lang_pred", "string").add("score", "double"))


def _sequences(data: np.ndarray) -> np.ndarray:
    """Codes of all sequences of one, two and three bytes; other ASCII than letters counts as space."""
    wide = _PLAIN[data].astype(np.int32)
    two = (wide[:-1] << 8 | wide[1:]) if len(wide) > 1 else wide[:0]
    three = (two[:-1] << 8 | wide[2:]) if len(wide) > 2 else wide[:0]
    return np.concatenate([three, two + (1 << 24), wide + (1 << 24) + (1 << 16)])


def _text_bytes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for low, _, words in text_batches(texts, pc.utf8_lower):
        for row, (begin, end) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
            yield low + row, words.data[begin:end]


def _landmark_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [np.unique(_sequences(data)) for _, data in _text_bytes(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(codes, pa.list_(pa.int32()))], ["lang", "codes"])


def _scores(model: LanguageModel):
    """A function from texts to one row of scores for each: normalised presence times weights."""
    places = np.zeros(_CODES, np.int32)
    places[model.codes] = np.arange(1, len(model.codes) + 1)
    weights = np.vstack([np.zeros((1, model.weights.shape[1]), np.float32), model.weights])

    def score(texts: pa.Array) -> np.ndarray:
        out = np.zeros((len(texts), weights.shape[1]), np.float32)
        present = np.zeros((_ROWS_AT_ONCE, len(weights)), np.float32)
        waiting: list[int] = []

        def flush() -> None:
            block = present[: len(waiting)]
            block[:, 0] = 0
            norms = np.sqrt(np.maximum(block.sum(axis=1, keepdims=True), 1))
            out[waiting] = block @ weights / norms + model.offsets
            block[:] = 0
            waiting.clear()

        for row, data in _text_bytes(texts):
            present[len(waiting), places[_sequences(data)]] = 1
            waiting.append(row)
            if len(waiting) == _ROWS_AT_ONCE:
                flush()
        if waiting:
            flush()
        return out

    return score


def _kernel_rows(landmarks: LanguageModel):
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scores(landmarks)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(list(score(batch["text"])), pa.list_(pa.float32()))], ["lang", "kernel"])

    return kernel


def _predict(model: LanguageModel, others: list[str]):
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        names = pa.array([*fitted.languages, UNKNOWN], pa.string())
        score = _scores(fitted) if fitted.languages else None
        for batch in batches:
            best = np.full(len(batch), len(fitted.languages))
            sure = np.zeros(len(batch))
            if score:
                has_letter = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
                scores = np.exp(SHARPNESS * score(batch["text"]).astype(np.float64))
                scores /= scores.sum(axis=1, keepdims=True)
                best = np.where(has_letter, scores.argmax(axis=1), best)
                sure = np.where(has_letter, scores.max(axis=1), 0.0)
            columns = [batch[name] for name in others]
            yield pa.RecordBatch.from_arrays([*columns, names.take(pa.array(best)), pa.array(sure)], [*others, "lang_pred", "score"])

    return predict


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Drop documents without any letter; a missing ``lang`` is filled with the prediction.

    It stays null if no document has a ``lang`` to learn from.
    """
    model = fit_languages(docs)
    named = predict_languages(docs.where(F.col("text").rlike(r"\p{L}")), model, [F.struct("*").alias("row")])
    fields = [F.coalesce("row.lang", F.nullif("lang_pred", F.lit(UNKNOWN))).alias("lang") if name == "lang" else F.col(f"row.`{name}`") for name in docs.columns]
    return named.select(*fields)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, predicted by a model that never saw a fifth of them.

    A document is held out if the CRC-32 of its id, as text, is divisible by 5.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_languages(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return predict_languages(docs, model, ["doc_id", held_out.alias("held_out")])
