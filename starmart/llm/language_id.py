"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over a window of UTF-8 bytes; the strongest
response of each filter feeds a softmax over the languages. Training runs in
numpy on the driver, on a bounded sample of labelled windows. Prediction cuts
whole texts into windows of fixed length and averages what the network says.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
# Windows that go through the network at once.
BATCH = 64


@dataclass
class ByteCNN:
    """``filters[w]`` has shape (w, 256, FILTERS): the response of every filter to each byte at each of its places."""
    languages: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Per width, every filter's response at every place: (places, windows, FILTERS).

        Places come first because numpy finds the maximum over the first axis fastest."""
        by_place = np.ascontiguousarray(windows.T)
        for width, table in self.filters.items():
            span = len(by_place) - width + 1
            response = np.take(table[0], by_place[:span], axis=0)
            for k in range(1, width):
                response += np.take(table[k], by_place[k:k + span], axis=0)
            yield response

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        return _softmax(np.maximum(pooled, 0) @ self.weights + self.bias)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self.classify(np.concatenate([r.max(axis=0) for r in self.responses(windows)], axis=1))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows_of(text: bytes) -> np.ndarray:
    """The text's bytes in rows of WINDOW, the last one filled up with spaces."""
    rows = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(rows * WINDOW), np.uint8).reshape(rows, WINDOW)


def fit(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 12, rate: float = 0.01, seed: int = 5) -> ByteCNN:
    """Trains by Adam on cross-entropy. Only the place of a filter's strongest response gets its gradient."""
    rng = np.random.default_rng(seed)
    net = ByteCNN(languages, {w: rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
                  rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    values = [*net.filters.values(), net.weights, net.bias]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            some = order[at:at + 64]
            x = windows[some]
            responses = list(net.responses(x))
            pooled = np.concatenate([r.max(axis=0) for r in responses], axis=1)
            places = np.concatenate([r.argmax(axis=0) for r in responses], axis=1)
            active = np.maximum(pooled, 0)
            error = net.classify(pooled)
            error[np.arange(len(some)), labels[some]] -= 1
            error /= len(some)
            back = (error @ net.weights.T) * (pooled > 0)
            gradients = []
            for n, width in enumerate(WIDTHS):
                g = np.zeros_like(net.filters[width])
                own = slice(n * FILTERS, (n + 1) * FILTERS)
                for k in range(width):
                    np.add.at(g[k], (np.take_along_axis(x, places[:, own] + k, axis=1), np.arange(FILTERS)), back[:, own])
                gradients.append(g)
            gradients += [active.T @ error, error.sum(axis=0)]
            step += 1
            for v, g, (m, s) in zip(values, gradients, moments):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return net


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 1500) -> ByteCNN | None:
    """A network fitted on about ``per_language`` windows of each language; None without labelled text.

    Texts are drawn by a hash of themselves, so the same rows give the same
    network, and a window is cut at a place that the hash names as well."""
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    hashed = F.xxhash64(text_col)
    # Copies of a text give one window, so they count once.
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).agg(F.count_distinct(hashed)).collect()}
    if not counts:
        return None
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col(lang_col) == lang, per_language / n).otherwise(share)
    start = F.pmod(hashed, F.greatest(F.char_length(text_col) - WINDOW, F.lit(1))) + 1
    drawn = known.where(F.pmod(F.shiftright(hashed, 8), F.lit(1 << 20)) < share * (1 << 20)) \
        .select(F.col(lang_col).alias("lang"), F.substring(F.col(text_col), start, F.lit(WINDOW)).cast("binary").alias("window")) \
        .dropDuplicates().toArrow()
    rows = sorted(zip(drawn["lang"].to_pylist(), drawn["window"].to_pylist()))
    languages = sorted({lang for lang, _ in rows})
    if not languages:
        return None
    return fit(np.concatenate([windows_of(w)[:1] for _, w in rows]), np.array([languages.index(lang) for lang, _ in rows]), languages)


def predict(docs: DataFrame, model: ByteCNN | None, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs``, or only its columns ``keep``, with ``lang_pred``, ``score``, the mean probability of that language over the whole text,
    and ``lang_certainty``, the mean over its windows of the highest probability, whichever language that is.

    The two differ in texts of several languages. A NULL text, one without a
    letter, or any text when there is no model gives ``und`` with 0 for both."""
    kept = [c for c in keep or docs.columns if c not in ("lang_pred", "score", "lang_certainty")]
    source = docs.select(*[F.col(c).alias(f"c{n}") for n, c in enumerate(kept)],
                         F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col).cast("binary")).alias("bytes"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(text: bytes | None) -> tuple[str, float, float]:
        if text is None or sent.value is None:
            return UNKNOWN, 0.0, 0.0
        windows = windows_of(text)
        total, highest = np.zeros(len(sent.value.languages)), 0.0
        for at in range(0, len(windows), BATCH):
            found = sent.value.probabilities(windows[at:at + BATCH])
            total += found.sum(axis=0, dtype=np.float64)
            highest += float(found.max(axis=1).sum(dtype=np.float64))
        mean = np.minimum(total / len(windows), 1.0)
        return sent.value.languages[int(mean.argmax())], float(mean.max()), min(highest / len(windows), 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(t.as_py()) for t in batch.column(batch.num_columns - 1)]
            judged = [pa.array([f[n] for f in found], kind) for n, kind in enumerate((pa.string(), pa.float64(), pa.float64()))]
            yield pa.record_batch([*batch.columns[:-1], *judged], [*batch.schema.names[:-1], "lang_pred", "score", "lang_certainty"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    judged = source.mapInArrow(run, f"{fields}, lang_pred string, score double, lang_certainty double")
    return judged.select(*[F.col(f"c{n}").alias(c) for n, c in enumerate(kept)], "lang_pred", "score", "lang_certainty")


def is_held_out(id_col: Column) -> Column:
    """True for the fifth of the documents that training leaves out."""
    return F.crc32(id_col.cast("string").cast("binary")) % 5 == 0


def identify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             keep: list[str] | None = None, **options) -> DataFrame:
    """``docs``, or only its columns ``keep``, with ``held_out`` and what predict() adds, by a network trained on the rows not held out.

    Rows without an id are predicted, but neither held out nor learned from."""
    held_out = F.coalesce(is_held_out(F.col(id_col)), F.lit(False))
    model = train(docs.where(~is_held_out(F.col(id_col))), text_col, lang_col, **options)
    return predict(docs.withColumn("held_out", held_out), model, text_col, [*(keep or docs.drop("held_out").columns), "held_out"])
