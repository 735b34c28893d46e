"""Allow and block rules for urls, and boosted trees for the urls that no rule decides.

The trees learn from urls that rules decide. They see lexical features only: lengths, depth,
digit share, character entropy, parameter counts, and how often hosts of the same suffix
were blocked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.llm.arrays import Texts, owners, stored, sums
from zonalytics.sources.tables import read_table

RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
MAX_LABELLED = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_urls(pages: DataFrame) -> DataFrame:
    """Adds ``host`` and ``path``; both are empty for a null url or one without ``://``."""
    host, path = (F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2))
    return pages.withColumns({"host": F.translate(host, UPPER, LOWER), "path": path})


def apply_rules(urls: DataFrame, rules=RULES) -> DataFrame:
    """Adds the longest fitting ``rule`` and its ``verdict``, both null where none fits.

    A rule fits its host and all subdomains, if the path begins with the rule's path.
    """
    rule = verdict = F.lit(None).cast("string")
    for action, host, path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, action).otherwise(verdict)
    return urls.withColumns({"rule": rule, "verdict": verdict})


def _lexical(column: pa.Array) -> np.ndarray:
    """Lexical features of each url, one row each."""
    texts = Texts(column)
    data, at = texts.data, texts.offsets
    size = np.diff(at)
    counts = np.bincount(owners(at) * 256 + data, minlength=256 * len(texts)).reshape(-1, 256)
    share = counts / np.maximum(size, 1)[:, None]
    entropy = -(share * np.log2(np.where(share > 0, share, 1))).sum(axis=1)
    digits = sums((data >= 0x30) & (data <= 0x39), at) / np.maximum(size, 1)
    number = [counts[:, ord(c)] for c in "/.-_=&?%#"]
    return np.stack([size, digits, entropy, *number], axis=1).astype(float)


def suffix_rates(urls: DataFrame) -> DataFrame:
    """For each last label of a host, the blocked share of all urls that rules decide."""
    decided = urls.where("verdict is not null").groupBy(F.substring_index("host", ".", -1).alias("_suffix"))
    return decided.agg(((F.count_if(F.col("verdict") == "block") + 1) / (F.count("*") + 2)).alias("_rate"))


def with_features(urls: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds the vector ``features``; suffixes that ``rates`` lacks count as half blocked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts = batch.column("host").to_pylist()
            rates = np.asarray(batch.column("_rate")).reshape(-1, 1)
            labels = np.array([[len(h), h.count("."), h.startswith("www.")] for h in hosts], float).reshape(-1, 3)
            found = np.hstack([_lexical(batch.column("url")), labels, rates])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(list(found), pa.list_(pa.float64()))], [*batch.schema.names[:-1], "features"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema)
    rated = urls.withColumn("_suffix", F.substring_index("host", ".", -1)).join(F.broadcast(rates), "_suffix", "left")
    rated = rated.select(*urls.columns, F.coalesce("_rate", F.lit(0.5)).alias("_rate"))
    return rated.mapInArrow(run, f"{schema}, features array<double>").withColumn("features", array_to_vector("features"))


def judge_urls(pages: DataFrame, rules=RULES, most: int = MAX_LABELLED) -> DataFrame:
    """Host, path, rule and verdict (allow or block) of every page's url.

    The classifier learns from at most ``most`` urls that rules decide, those with the lowest
    url hashes. If these show one verdict only, or none, urls without a rule are allowed. How often
    a suffix is blocked is counted on all urls that rules decide.
    """
    urls = apply_rules(split_urls(pages.select(F.col("page_id").cast("long").alias("page_id"), "url")), rules)
    labelled = urls.where("verdict is not null").orderBy(F.xxhash64("url"), "page_id").limit(most).withColumn("label", (F.col("verdict") == "block").cast("double"))
    blocked, of = labelled.agg(F.sum("label"), F.count("*")).first()
    undecided = F.lit("allow")
    columns = ["page_id", "host", "path", "rule"]
    if of and 0 < blocked < of:
        rates = stored(suffix_rates(urls), "suffix_rates")
        model = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=7).fit(with_features(labelled, rates).select("label", "features"))
        urls = model.transform(with_features(urls, rates))
        undecided = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return urls.select(*columns, F.coalesce("verdict", undecided).alias("verdict"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(read_table(spark, root, "pages"))
