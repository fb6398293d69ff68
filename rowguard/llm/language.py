"""Language of whole texts: first the family, then linear support vector machines between its languages."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from rowguard.llm.hashing import slices

# Closely related languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt ug uz",
    "indo-aryan": "bn gu hi mr ne pa sd ur",
    "dravidian": "kn ml ta te",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt",
    "austronesian": "id jv ms mg tl",
}
FEATURES = 4096
UNKNOWN = "und"


def family(language: str) -> str:
    """The family of a language code such as ``de`` or ``pt-BR``."""
    code = language.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), f"only {language}")


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it isn't a letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(k)).isalpha() else 32 for k in range(0x110000)], np.uint32)


def letter_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(features, has letters): how often pairs and triples of letters occur in each whole text, hashed and normalised."""
    found = [t or "" for t in texts.to_pylist()]
    n = len(found)
    doc = np.repeat(np.arange(n), [len(t) + 1 for t in found])
    points = np.frombuffer((" ".join(found) + " ").encode("utf-32-le", "replace"), np.uint32)
    letters = _letters()[points].astype(np.uint64)
    is_letter = letters != 32
    counts = np.zeros(n * FEATURES)
    for k in (2, 3):
        key, some = np.zeros(max(0, len(letters) - k + 1), np.uint64), np.zeros(max(0, len(letters) - k + 1), bool)
        for j in range(k):
            key = key * np.uint64(0x9E3779B97F4A7C15) + letters[j : len(letters) - k + 1 + j]
            some |= is_letter[j : len(letters) - k + 1 + j]
        slot = ((key * np.uint64(0xC4CEB9FE1A85EC53)) >> np.uint64(52)).astype(np.int64)
        counts += np.bincount((doc[: len(key)] * FEATURES + slot)[some], minlength=n * FEATURES)
    x = np.sqrt(counts.reshape(n, FEATURES), dtype=np.float32)
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    return x, np.bincount(doc, is_letter, minlength=n) > 0


def train_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights, the last a constant, of a linear machine with squared hinge loss; ``y`` is 1 or -1, both count alike."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead)) * share * y
        new = ahead - (penalty * ahead - 2 * (slack @ x)) / (4 + penalty)
        w, ahead = new, new + (new - w) * (k / (k + 3))
    return w


class Vote:
    """One-versus-one machines between some classes."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels.tolist()))
        self.machines = []
        for a, b in combinations(range(len(self.classes)), 2):
            own = np.isin(labels, [self.classes[a], self.classes[b]])
            y = np.where(labels[own] == self.classes[a], 1, -1).astype(np.float32)
            self.machines.append((a, b, train_svm(x[own], y)))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(class number, score from 0 to 1): the class with most support, and its mean chance against the others."""
        if len(self.classes) == 1:
            return np.zeros(len(x), int), np.ones(len(x))
        support = np.zeros((len(x), len(self.classes)))
        for a, b, w in self.machines:
            chance = 1 / (1 + np.exp(-4 * (x @ w[:-1] + w[-1]).astype(np.float64)))
            support[:, a] += chance
            support[:, b] += 1 - chance
        best = support.argmax(axis=1)
        return best, support.max(axis=1) / (len(self.classes) - 1)


class LanguageModel:
    """A vote between families, then one between the languages of the winner."""

    def __init__(self, x: np.ndarray, languages: list[str]):
        languages = np.array(languages, object)
        families = np.array([family(c) for c in languages], object)
        self.families = Vote(x, families) if len(x) else None
        self.within = {f: Vote(x[families == f], languages[families == f]) for f in sorted(set(families.tolist()))}

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """(language, score) of each text; ``und`` and 0 for one without a letter."""
        x, known = letter_features(texts)
        out, score = np.full(len(x), UNKNOWN, object), np.zeros(len(x))
        if self.families is None or not len(x):
            return out.tolist(), score
        chosen, sure = self.families.predict(x)
        for k, name in enumerate(self.families.classes):
            rows = np.flatnonzero(known & (chosen == k))
            if len(rows):
                vote = self.within[name]
                language, within = vote.predict(x[rows])
                out[rows] = np.array(vote.classes, object)[language]
                score[rows] = sure[rows] * within
        return out.tolist(), score


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 1, rows=128):
            x, known = letter_features(part.column(1))
            rows = pa.array([v.tobytes() if k else None for v, k in zip(x, known, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), rows], ["lang", "x"])


def train_language_model(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """Fit a model on up to ``per_language`` different whole ``text`` of each ``lang``, those with the smallest hashes.

    Rows without a language or a letter are not used, and copies count once.
    The features of the sample, 16 KB a text, are all that the driver receives.
    """
    rows = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    rows = rows.where("lang is not null and text is not null").withColumn("draw", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = rows.select("lang", "draw").distinct().withColumn("place", place).where(F.col("place") <= per_language).drop("place")
    texts = rows.join(F.broadcast(drawn), ["lang", "draw"]).groupBy("lang", "draw").agg(F.min("text").alias("text"))
    sample = texts.select("lang", "text").mapInArrow(_features, "lang string, x binary").where("x is not null").collect()
    sample.sort(key=lambda r: (r.lang, bytes(r.x)))
    x = np.array([np.frombuffer(r.x, np.float32) for r in sample], np.float32).reshape(-1, FEATURES)
    return LanguageModel(x, [r.lang for r in sample])


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel, column: int, names: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, column, rows=128):
            language, score = model.predict(part.column(column))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(language, pa.string()), pa.array(score)], [*part.schema.names, *names]
            )


def predict_languages(docs: DataFrame, model: LanguageModel, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The rows of ``docs`` with the predicted language and its score under these ``names``, judged by the whole ``text`` alone.

    A text that is null or has no letter gets ``und`` and score 0. Columns of
    these names that ``docs`` has already are replaced.
    """
    docs = docs.drop(*names)
    schema = StructType([*docs.schema.fields, StructField(names[0], StringType()), StructField(names[1], DoubleType())])
    return docs.mapInArrow(partial(_predict, model=model, column=docs.columns.index("text"), names=names), schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training to measure accuracy: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
