"""Find secrets in texts: fixed rules, and a small convolutional network for the rest.

The rules know assignments to telling names, access keys and long hexadecimal runs.
Every other long run of key characters is a candidate, which a network over its
characters and those around it judges. It learns from what the rules find in a sample
of the documents, from other candidates there, and from keys made up in many formats.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_LEAST = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_NAMES = ("passw", "secret", "token", "api")

#: Characters that the network sees at once, those before a candidate among them.
WINDOW = 64
BEFORE = 20
FILTERS = 24
WIDTH = 5
SAMPLE_DOCUMENTS = 20_000
SAMPLE_FINDINGS = 4_000
#: Share of the held-back secrets that the threshold must let through.
RECALL = 0.97
MASK = "[secret]"

_GROUPS = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "abcdefABCDEF", "aeiouAEIOU", "+/_-", "=:", "\"'`", string.whitespace)
_FEATURES = np.array([[chr(code) in group for group in _GROUPS] for code in range(128)] + [[False] * len(_GROUPS)], np.float32)


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """What the rules find, as (start, end, kind)."""
    found, lower = [], text.lower()
    if any(name in lower for name in _NAMES):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LEAST]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


def candidates(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Runs of key characters that hold a letter and a digit or mixed case, and meet no span found before."""
    found, starts, ends = [], [], []
    for start, end, _ in sorted(taken):
        if not ends or start > ends[-1]:
            starts.append(start)
            ends.append(end)
        else:
            ends[-1] = max(ends[-1], end)
    free = lambda start, end: (i := bisect_right(ends, start)) == len(ends) or starts[i] >= end
    for match in CANDIDATE.finditer(text):
        run = match[0]
        if not run.isalpha() or not (run.islower() or run.isupper() or run.istitle()):
            if not run.isdigit() and free(*match.span()):
                found.append(match.span())
    return found


def windows(text: str, start: int, end: int) -> list[str]:
    """Candidate and surroundings as texts of the network's length; several for a long candidate."""
    step = WINDOW - BEFORE
    before = text[max(0, start - BEFORE) : start].rjust(BEFORE)
    view = (before + text[start : end + WINDOW]).ljust(BEFORE + end - start + WINDOW)
    return [view[at : at + WINDOW] for at in range(0, end - start, step)]


def _encode(texts: list[str]) -> np.ndarray:
    codes = np.array([np.frombuffer(text.encode("utf-32-le"), np.uint32) for text in texts]).reshape(-1, WINDOW)
    own = np.zeros((1, WINDOW, 1), np.float32)
    own[:, BEFORE:] = 1
    seen = _FEATURES[np.minimum(codes, 128)]
    return np.concatenate([seen, np.broadcast_to(own, (len(texts), WINDOW, 1))], axis=2)


@dataclass
class SecretModel:
    """Weights of the network, its calibration and its threshold."""

    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    def _hidden(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        views = np.lib.stride_tricks.sliding_window_view(inputs, WIDTH, axis=1)
        views = np.ascontiguousarray(views).reshape(len(inputs), WINDOW - WIDTH + 1, -1)
        active = np.maximum(views @ self.filters + self.biases, 0)
        pooled = np.concatenate([active.max(axis=1), active.mean(axis=1), np.ones((len(inputs), 1), np.float32)], axis=1)
        return views, active, pooled

    def margins(self, texts: list[str]) -> np.ndarray:
        parts = [self._hidden(_encode(texts[i : i + 2048]))[2] @ self.output for i in range(0, len(texts), 2048)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def probabilities(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * self.margins(texts) + self.scale[1], -30, 30)))

    def fit(self, texts: list[str], labels: np.ndarray, steps: int = 500, rate: float = 0.01, seed: int = 5) -> None:
        """Logistic loss, Adam steps on balanced batches."""
        random, inputs = np.random.default_rng(seed), _encode(texts)
        weights = [self.filters, self.biases, self.output]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        secret, plain = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
        for step in range(1, steps + 1):
            batch = np.concatenate([random.choice(secret, 64), random.choice(plain, 64)])
            views, active, pooled = self._hidden(inputs[batch])
            error = (1 / (1 + np.exp(-np.clip(pooled @ self.output, -30, 30))) - labels[batch]).astype(np.float32) / len(batch)
            back = error[:, None] * self.output[:FILTERS]
            spread = np.repeat((error[:, None] * self.output[FILTERS:-1])[:, None] / active.shape[1], active.shape[1], axis=1)
            np.put_along_axis(spread, top := active.argmax(axis=1)[:, None], np.take_along_axis(spread, top, 1) + back[:, None], 1)
            spread *= active > 0
            slopes = [np.einsum("bpi,bpf->if", views, spread, optimize=True), spread.sum(axis=(0, 1)), pooled.T @ error]
            for w, m, v, slope in zip(weights, first, second, slopes):
                slope = slope + 1e-4 * w
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, texts: list[str], labels: np.ndarray) -> None:
        """Fit slope and offset of the margin on held-back findings, then the highest threshold that keeps the recall."""
        margins, (a, b) = self.margins(texts), (1.0, 0.0)
        for _ in range(500):
            error = 1 / (1 + np.exp(-np.clip(a * margins + b, -30, 30))) - labels
            a, b = max(0.05, a - 0.05 * float((error * margins).mean())), b - 0.05 * float(error.mean())
        self.scale = a, b
        self.threshold = float(np.quantile(self.probabilities(texts)[labels == 1], 1 - RECALL, method="lower"))


def _made_up(random: np.random.Generator, contexts: list[str], count: int) -> tuple[list[str], list[int]]:
    """Random keys, and ordinary identifiers, set into given surroundings."""
    sets = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", "0123456789abcdef",
            "0123456789ABCDEF", string.ascii_uppercase + "234567", string.ascii_letters + string.digits + "-_")
    texts, labels = [], []
    for i in range(count):
        context = contexts[random.integers(len(contexts))].ljust(WINDOW)
        if i % 2:
            body = "".join(random.choice(list(sets[random.integers(len(sets))]), random.integers(20, 44)))
        else:
            words = ["".join(random.choice(list("aeiourstnlhd"), random.integers(3, 9))) for _ in range(5)]
            words = [word.title() if random.random() < 0.4 else word for word in words]
            body = ("-", "_", "", "/")[random.integers(4)].join(words) + str(random.integers(1000)) * int(random.integers(2))
        texts.append((context[:BEFORE] + body + context[BEFORE:]).ljust(WINDOW)[:WINDOW])
        labels.append(i % 2)
    return texts, labels


def train_secret_model(documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, sample_findings: int = SAMPLE_FINDINGS,
                       id_col: str = "doc_id", text_col: str = "text") -> SecretModel:
    """Train on at most ``sample_findings`` findings of either label from about ``sample_documents`` documents.

    Rule findings count as secrets, other candidates as harmless. Half of the
    findings' surroundings are blanked, so that the key itself must tell.
    """
    total = documents.count()
    share = int(1e6 * min(1.0, sample_documents / max(total, 1)))
    sample = documents.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share).select(F.col(text_col).alias("text"))

    def findings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in filter(None, batch["text"]):
                ruled = rule_spans(text)
                keys = [(ASSIGN.match(text, start).start(2) if kind == "assign" else start, end) for start, end, kind in ruled]
                rows += [(windows(text, start, end)[0], 1) for start, end in keys]
                rows += [(windows(text, start, end)[0], 0) for start, end in candidates(text, ruled)]
                rows += [(text[:WINDOW].ljust(WINDOW), 2)]
            yield pd.DataFrame(rows, columns=["window", "label"])

    found = sample.mapInPandas(findings, "window string, label int").distinct().checkpoint()
    picked = {label: [row[0] for row in found.where(F.col("label") == label).orderBy(F.xxhash64("window"), "window").select(
        "window").limit(sample_findings).collect()] for label in (0, 1, 2)}
    random = np.random.default_rng(11)
    texts, labels = _made_up(random, picked[2] + [" " * WINDOW], 2 * sample_findings)
    for label in (0, 1):
        texts += picked[label]
        labels += [label] * len(picked[label])
    texts = [" " * BEFORE + text[BEFORE:] if random.random() < 0.5 else text for text in texts]
    labels, held = np.array(labels), random.random(len(texts)) < 0.25
    inputs = WIDTH * (len(_GROUPS) + 1)
    model = SecretModel(random.normal(0, 0.2, (inputs, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                        random.normal(0, 0.1, 2 * FILTERS + 1).astype(np.float32))
    model.fit([text for text, out in zip(texts, held) if not out], labels[~held])
    model.calibrate([text for text, out in zip(texts, held) if out], labels[held])
    return model


def secret_spans(texts: list[str], model: SecretModel) -> list[list[tuple[int, int, str]]]:
    """All spans of each text, in order of start and kind."""
    spans = [rule_spans(text) for text in texts]
    found = [(i, start, end) for i, text in enumerate(texts) for start, end in candidates(text, spans[i])]
    views = [(number, view) for number, (i, start, end) in enumerate(found) for view in windows(texts[i], start, end)]
    likely = np.zeros(len(found))
    np.maximum.at(likely, [number for number, _ in views], model.probabilities([view for _, view in views]))
    for (i, start, end), probability in zip(found, likely):
        if probability >= model.threshold:
            spans[i].append((start, end, "model"))
    return [sorted(own, key=lambda span: (span[0], KINDS.index(span[2]))) for own in spans]


def find_secrets(documents: DataFrame, model: SecretModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """List the secrets of every document: ``doc_id`` and ``secrets``, an array of (start, end, kind).

    Positions are in characters, the end exclusive. A null or empty text has none.
    Repeated rows and null ids each have their row; only the two named columns are read.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = secret_spans([text or "" for text in batch["text"]], model)
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "secrets": [
                [{"start": start, "end": end, "kind": kind} for start, end, kind in own] for own in spans]})

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(scan, "doc_id long, secrets array<struct<start:int,end:int,kind:string>>")


def masked(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with every stretch of secrets replaced by a fixed mark."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(documents: DataFrame, model: SecretModel, text_col: str = "text") -> DataFrame:
    """Replace all secrets in a text column; rows, nulls and other columns stay as they are."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        spans = secret_spans([text or "" for text in texts], model)
        return pd.Series([text and masked(text, own) for text, own in zip(texts, spans)], dtype=object)

    return documents.withColumn(text_col, mask(F.col(text_col)))
