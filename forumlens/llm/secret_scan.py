"""Secrets in texts: a broad pattern finds candidates, a random forest removes false positives.

Three kinds of text are candidates: whatever is assigned to a name such as
``password``, whole and of any length; private key blocks; and elsewhere long
runs of key-like characters. The forest looks at a candidate's length, its
character transitions, how much of it common word pieces cover, the path it was
found under and the words before it. It is trained on labelled findings; findings are invented, from
the rules below, unless the caller passes a table of their own.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.trees import fit_forest, forest_score
from forumlens.sources.tables import read_table

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~-]{12,}")
ASSIGNED = re.compile(r"[:=]\s*[\"']?$")
BEFORE_CHARS = 40
SECRET_NAMES = r"token|secret|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key|private[_-]?key|auth|bearer|credential"
SECRET_WORDS = re.compile(rf"(?i)({SECRET_NAMES})")
# The value after a secret's name: up to the closing quote, or without quotes up to white space.
NAMED_VALUE = re.compile(rf"""(?i)(?:{SECRET_NAMES})[\w.-]{{0,40}}["']?\s{{0,4}}[:=]\s{{0,4}}(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+))""")
PRIVATE_KEY = re.compile(
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:\s+[A-Za-z-]+: [^\n]+)*(?:\s+[A-Za-z0-9+/=]{16,})*"
    r"(?:\s+[A-Za-z0-9+/=]{1,15})?(?:\s*-----END [A-Z ]{0,40}PRIVATE KEY-----)?"
)
# The most common pairs of letters in running text.
LETTER_PAIRS = set(
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce li ch ll be ma si om ur".split()
)
HARMLESS_WORDS = re.compile(r"(?i)(commit|sha\d*|md5|checksum|digest|etag|uuid|guid|revision|version|example|sample|isbn|order|ticket|image|href|src|url)")
TEST_PATH = re.compile(r"(?i)(test|example|sample|fixture|mock|docs?/)")
PIECES = re.compile(
    r"(?i)(tion|ing|ment|able|ness|the|and|for|with|from|this|that|not|get|set|key|name|value|user|data|file|path|index|list|test|type|time|date"
    r"|config|default|service|server|client|request|response|handler|manager|string|number|example|password|secret|your|change)"
)
TREES, DEPTH, SEED, ROWS_PER_RULE = 25, 8, 10, 40
THRESHOLD = 0.5


def features(before: str, candidate: str, path: str) -> list[float]:
    """What the forest sees of one candidate."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in candidate]
    n = len(kinds)
    lower = candidate.lower()
    # How far before the candidate the nearest telling word ends.
    secret, harmless = ([len(before) - m.end() for m in words.finditer(before)] for words in (SECRET_WORDS, HARMLESS_WORDS))
    return [
        n,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        kinds.count("d") / n,
        kinds.count("s") / n,
        len(set(lower)) / min(n, 36),
        sum(a + b in LETTER_PAIRS for a, b in zip(lower, lower[1:])) / n,
        sum(len(m[0]) for m in PIECES.finditer(candidate)) / n,
        bool(ASSIGNED.search(before)),
        before[-1:] in ("'", '"'),
        secret[-1] if secret else BEFORE_CHARS,
        harmless[-1] if harmless else BEFORE_CHARS,
        bool(TEST_PATH.search(path)),
    ]


def invented_findings(seed: int = SEED) -> list[tuple[str, str, str, int]]:
    """``(before, candidate, path, is_secret)`` rows, all made up from rules for training."""
    rng = random.Random(seed)
    hexes, keys = "0123456789abcdef", string.ascii_letters + string.digits
    words = "the value of request handler user config service index data time default response manager name list".split()

    def run(alphabet: str, *sizes: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(sizes)))

    def some(*choices: str) -> str:
        return rng.choice(choices)

    def prose() -> str:
        return " ".join(rng.choices(words, k=4)) + " "

    def assigned(*names: str) -> str:
        return prose() + some(*names) + some(" = ", "=", ": ", ' = "', ": '", '="')

    names, signs = ("password", "passwd", "pwd", "token", "secret", "api_key", "DB_PASSWORD", "auth_token"), "!&@#$%^*?"
    paths = ("src/app.py", "deploy/settings.yml", "web", "notes.txt")
    secrets = (
        lambda: (assigned("token", "auth_token", "TOKEN"), run(hexes, 32, 40, 64), some(*paths)),
        lambda: (assigned("secret", "client_secret", "SECRET"), run(keys, 24, 32, 40, 48), some(*paths)),
        lambda: (assigned("api_key", "apikey", "API_KEY", "access_key"), run(keys + "-_", 20, 32, 39), some(*paths)),
        lambda: (assigned("password", "passwd", "pwd"), run(keys, 12, 14, 16, 20) + run(string.digits, 1, 2), some(*paths)),
        lambda: (prose() + "Bearer ", run(keys + "-_", 32, 64), some(*paths)),
        lambda: (assigned("token", "TOKEN"), run(hexes, 40).upper(), some(*paths)),
        *[lambda: (assigned(*names), run(keys, *range(6, 17)), some(*paths))] * 2,
        *[lambda: (assigned(*names), run(keys + signs, *range(6, 65)), some(*paths))] * 2,
        *[lambda: (assigned(*names), some(*words, "dragon", "sunshine", "monkey").title() + run(string.digits, 1, 2, 3, 4) + run(signs, 0, 1), some(*paths))] * 2,
        lambda: (prose(), f"-----BEGIN {some('', 'RSA ', 'EC ')}PRIVATE KEY-----\n" + "\n".join(run(keys + "+/", 64) for _ in range(rng.randint(2, 25))), some(*paths)),
    )
    harmless = (
        lambda: (prose() + some("commit ", "revision ", "sha1: "), run(hexes, 40), some(*paths)),
        lambda: (assigned("checksum", "sha256", "md5", "etag"), run(hexes, 32, 64), some(*paths)),
        lambda: (assigned("uuid", "guid", "id"), "-".join(run(hexes, k) for k in (8, 4, 4, 4, 12)), some(*paths)),
        lambda: (prose(), run(string.digits, 12, 13, 16), some(*paths)),
        lambda: (prose(), "-".join(run(string.digits, k) for k in (4, 2, 2)) + "-" + some(*words), some(*paths)),
        lambda: (prose(), "".join(w.title() for w in rng.choices(words, k=3)) + some("", "2", "V1"), some(*paths)),
        lambda: (assigned("password", "token", "secret"), "_".join(rng.choices(words, k=3)), some(*paths)),
        lambda: (prose() + some("href=", "url: ", "image "), "/".join(rng.choices(words, k=4)) + run(string.digits, 1, 3), some(*paths)),
        lambda: (assigned("token", "api_key", "secret"), some("your-", "example-", "change-") + some(*words) + "-value1", "docs/example.md"),
        lambda: (assigned("password", "token"), run(keys, 12, 16, 24), some("tests/test_app.py", "fixtures/sample.yml")),
        lambda: (prose(), run(string.ascii_lowercase, 12, 15, 18), some(*paths)),
        lambda: (prose() + some(*names) + some(": ", " = "), some(*words) + some("", ".", ","), some(*paths)),
        lambda: (assigned(*names), " ".join(rng.choices(words, k=rng.randint(2, 9))), some(*paths)),
        lambda: (prose() + some(*names) + some(" = ", "="), some("get_", "read_", "self.", "request.", "os.environ.") + some(*words) + some("", "()", "_name", "(x)"), some(*paths)),
        lambda: (assigned(*names), some("${", "{{", "<", "%(") + some(*words).upper() + some("_TOKEN", "_PASSWORD", "") + some("}", "}}", ">", ")s"), some(*paths)),
        lambda: (prose() + some(*names) + some(" = ", ": "), some("None", "null", "true", "false", "True", "False", "''", "str", "string,"), some(*paths)),
        lambda: (assigned(*names), some("*", "x", "X", ".") * rng.randint(3, 12), some(*paths)),
    )
    rows = [(*rule()[:3], label) for label, rules in ((1, secrets), (0, harmless)) for rule in rules for _ in range(ROWS_PER_RULE)]
    return [(before[-BEFORE_CHARS:], candidate, path, label) for before, candidate, path, label in rows]


@lru_cache(maxsize=4)
def _forest(findings: tuple[tuple[str, str, str, int], ...]) -> list:
    return fit_forest(np.array([features(*f[:3]) for f in findings]), np.array([f[3] for f in findings]), TREES, DEPTH, SEED)


def candidates(text: str) -> Iterator[tuple[int, str, str]]:
    """``(start, candidate, text before)`` of everything worth a look, in order; none overlaps another."""
    spans, reached = [], 0
    for span in sorted([*(m.span() for m in PRIVATE_KEY.finditer(text)), *(m.span(m.lastindex) for m in NAMED_VALUE.finditer(text))]):
        if span[0] >= reached:
            spans.append(span)
            reached = span[1]
    ends = [end for _, end in spans]
    for m in CANDIDATE.finditer(text):
        after = bisect_right(ends, m.start())  # the first span that ends behind the run's start
        if after < len(ends) and spans[after][0] < m.end():
            continue  # a run that a named value or a key lies in, or the other way round
        if not m[0].isalpha() or ASSIGNED.search(text, max(0, m.start() - BEFORE_CHARS), m.start()):
            spans.append(m.span())
    for start, end in sorted(spans):
        yield start, text[start:end], text[max(0, start - BEFORE_CHARS) : start]


def scan_secrets(docs: DataFrame, path: str = "source", findings: Sequence[tuple[str, str, str, int]] | None = None) -> DataFrame:
    """``doc_id, start, length, masked, probability``: one row for each secret in ``docs(doc_id, text)``.

    ``path`` names the column that tells where a text comes from. ``start`` is
    a 0-based character position; ``masked`` shows the first four characters
    only. Null and empty texts have no secrets; repeated rows repeat theirs.
    """
    table = tuple(findings or invented_findings())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = _forest(table)
        for batch in batches:
            found = [
                (doc_id, start, candidate, features(before, candidate, where or ""))
                for doc_id, where, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "path", "text")))
                for start, candidate, before in candidates(text or "")
            ]
            scores = forest_score(forest, np.array([f[3] for f in found]))
            rows = [(d, s, len(c), c[:4] + "…", float(p)) for (d, s, c, _), p in zip(found, scores) if p >= THRESHOLD]
            columns = list(zip(*rows)) if rows else [()] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "start", "length", "masked", "probability"]
            )

    docs = docs.select(F.col("doc_id").cast("long"), F.col(path).cast("string").alias("path"), "text")
    return docs.mapInArrow(run, "doc_id long, start long, length long, masked string, probability double")


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every secret in the documents."""
    return scan_secrets(read_table(spark, tables_dir, "documents"))
