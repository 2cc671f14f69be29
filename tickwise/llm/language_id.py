"""Language identification: the language family first, then the language within it.

Both decisions are made by linear support vector machines, one per pair of
classes, over hashed byte trigrams of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 4096
BLOCK_BYTES = 1 << 20
SAMPLE_PER_LANGUAGE = 300
LETTER = regex.compile(r"\p{L}")

# Languages by family.  A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "pt", "it", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk"),
    "indic": ("hi", "bn", "ur", "mr", "ne"),
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}


def letters_only() -> np.ndarray:
    """Maps each byte: capitals to small letters, other ASCII marks and digits to a space."""
    table = np.arange(256, dtype=np.uint32)
    table[:128] = 32
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    return table


LETTERS = letters_only()


def features(text: bytes) -> np.ndarray:
    """Square roots of hashed trigram counts, scaled to length 1; texts are read in blocks."""
    counts = np.zeros(BUCKETS)
    for at in range(0, len(text), BLOCK_BYTES):
        b = LETTERS[np.frombuffer(text[max(0, at - 2) : at + BLOCK_BYTES], np.uint8)]
        if len(b) > 2:
            grams = (b[:-2] | b[1:-1] << 8 | b[2:] << 16) * np.uint32(2654435761)
            counts += np.bincount(grams >> 20, minlength=BUCKETS)
    counts[(32 * 0x010101 * 2654435761 % (1 << 32)) >> 20] = 0  # runs of spaces
    vector = np.sqrt(counts)
    return vector / (np.linalg.norm(vector) or 1.0)


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by accelerated gradient descent."""
    w = previous = np.zeros(x.shape[1])
    rate = 1 / (2 + penalty)
    for k in range(steps):
        ahead = w + k / (k + 3) * (w - previous)
        slack = np.maximum(0, 1 - y * (x @ ahead))
        gradient = penalty * ahead - 2 * (x.T @ (y * slack)) / len(y)
        previous, w = w, ahead - rate * gradient
    return w


@dataclass
class Pairwise:
    """One machine per pair of classes; the class with most votes wins, then the larger margin."""

    classes: list[str]
    weights: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, labels: np.ndarray) -> Pairwise:
        classes, weights = sorted(set(labels)), []
        for a, b in combinations(classes, 2):
            of_a, of_b = labels == a, labels == b
            # Classes count alike, however many rows each has.
            n = max(of_a.sum(), of_b.sum())
            rows = np.concatenate([np.resize(np.flatnonzero(of_a), n), np.resize(np.flatnonzero(of_b), n)])
            weights.append(fit_machine(x[rows], np.repeat([1.0, -1.0], n)))
        return Pairwise(classes, np.array(weights).reshape(len(weights), x.shape[1]))

    def decide(self, vector: np.ndarray) -> tuple[str, float]:
        votes = np.zeros(len(self.classes))
        margins = self.weights @ vector
        for (a, b), margin in zip(combinations(range(len(self.classes)), 2), margins, strict=True):
            sure = 1 / (1 + np.exp(-4 * np.clip(margin, -50, 50)))
            votes[a] += (margin >= 0) + sure / 1e3
            votes[b] += (margin < 0) + (1 - sure) / 1e3
        best = int(votes.argmax())
        pairs = [(m if a == best else -m) for (a, b), m in zip(combinations(range(len(votes)), 2), margins, strict=True) if best in (a, b)]
        return self.classes[best], float(1 / (1 + np.exp(-4 * np.clip(min(pairs, default=50), -50, 50))))


@dataclass
class LanguageModel:
    families: Pairwise
    languages: dict[str, Pairwise]

    def predict(self, text: str | None) -> tuple[str, float]:
        """A learned language and how sure it is; ``und`` and 0 for texts without letters."""
        if not text or not LETTER.search(text) or not self.families.classes:
            return UNKNOWN, 0.0
        vector = features(text.encode())
        family, sure = self.families.decide(vector)
        language, within = self.languages[family].decide(vector)
        return language, sure * within


def train(
    labelled: DataFrame,
    per_language: int = SAMPLE_PER_LANGUAGE,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on at most ``per_language`` texts of each language.

    The sample is the rows with the smallest hashed ids, so it is the same in
    every run.  Rows without text or language are not used; a table without
    usable rows gives a model that always answers ``und``.
    """
    usable = labelled.where(F.col(language_column).isNotNull() & F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)))
    first = Window.partitionBy("_lang").orderBy("_order", "_id")
    chosen = (
        usable.select(F.col(id_column).alias("_id"), F.col(language_column).alias("_lang"), F.xxhash64(id_column).alias("_order"))
        .withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") <= per_language)
        .select("_id", "_lang")
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [features(text.as_buffer().to_pybytes()).astype("float32").tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary())], ["lang", "vector"])

    # The chosen ids are few: the number of languages times per_language.
    texts = usable.select(F.col(id_column).alias("_id"), F.col(text_column).cast("binary").alias("_text"))
    sample = (
        texts.join(F.broadcast(chosen), "_id").select("_lang", "_text")
        .mapInArrow(extract, "lang string, vector binary").toPandas()
        .sort_values(["lang", "vector"])
    )
    x = np.array([np.frombuffer(v, "float32") for v in sample["vector"]], dtype=float).reshape(len(sample), BUCKETS)
    languages = sample["lang"].to_numpy(dtype=object)
    families = np.array([FAMILY_OF.get(lang, lang) for lang in languages], dtype=object)
    within = {family: Pairwise.fit(x[families == family], languages[families == family]) for family in set(families)}
    return LanguageModel(Pairwise.fit(x, families), within)


def predict(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column, ``lang_pred`` and ``score`` (0 to 1) for every row, read from the text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [id_column, "lang_pred", "score"],
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {id_type}, lang_pred string, score double")
