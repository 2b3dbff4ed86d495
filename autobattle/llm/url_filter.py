"""Judge URLs by rules for hosts and paths, and by a learnt model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and
path, fitted to a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAMS = (3, 4)
FEATURES = 4096
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Invented URLs with names that advertising, betting, adult and link-farm sites tend to have, and ordinary ones.
LABELLED_URLS = {f"http://{url}": "block" for url in (
    "casino-king.example.com/en/12", "www.online-casino.example.org/play", "win-casino.example.net/bonus?id=3",
    "best-bets.example.com/en/7", "freebets.example.org/de/91", "sports-bet.example.net/odds", "poker-win.example.com/fr/5",
    "cheap-meds.example.org/en/44", "pills-online.example.com/buy", "cheap-pill-shop.example.net/es/8", "viagra.example.com/order",
    "adult-video.example.com/en/3", "xxx-adult.example.org/fr/17", "adult.example.net/de/2", "sexcams.example.com/live",
    "ads.example.com/click", "track-ads.example.net/en/6", "adserver.example.org/banner", "ads-tracker.example.com/pixel",
    "spam-links.example.org/en/9", "link-farm.example.com/fr/13", "spamsite.example.net/de/4", "seo-farm.example.org/es/21",
    "free-money.example.com/win", "loans-cheap.example.net/en/15", "win-prize.example.org/claim",
)} | {f"http://{url}": "allow" for url in (
    "www.example.com/en/12", "news.example.org/de/3481", "blog.example.com/fr/91?page=2", "m.example.net/es/5",
    "library.example.org/en/720/", "blog.garden.example.com/en/44.html", "m.weather.example.org/de/17", "www.museum.example.net/fr/8",
    "docs.example.com/en/guide", "school.example.org/es/208", "thesis.example.net/en/31", "history.example.com/de/6502",
    "www.theatre.example.org/fr/77.html", "recipes.example.com/es/940", "m.station.example.com/en/13", "forum.example.net/de/59",
    "science.example.org/en/4", "blog.mountain.example.org/en/860", "other.example.com/fr/2#top", "river.example.net/es/36",
    "maps.example.com/de/1175", "nation.example.org/en/29", "www.letters.example.com/en/503", "train.example.net/fr/64",
    "hotel.example.org/de/18.html", "earth.example.com/es/7",
)}


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that covers a URL, or null.

    A rule covers its host with all subdomains and the paths that start with its own.
    """
    chain = None
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        chain = F.when(fits, rule) if chain is None else chain.when(fits, rule)
    return chain if chain is not None else F.lit(None).cast("string")


def labelled_urls(spark: SparkSession, urls: dict[str, str] | None = None) -> DataFrame:
    """The labelled table ``(host, path, blocked)`` of URLs and their verdicts, by default :data:`LABELLED_URLS`."""
    rows = spark.createDataFrame(sorted((LABELLED_URLS if urls is None else urls).items()), "url string, verdict string")
    return rows.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), (F.col("verdict") == "block").cast("double").alias("blocked"))


def fit_url_model(labelled: DataFrame) -> PipelineModel | None:
    """Fit the model to ``(host, path, blocked)``; None if the table lacks either class."""
    if labelled.select("blocked").distinct().count() < 2:
        return None
    letters = SQLTransformer(statement="SELECT *, split(concat('^', host, '$'), '') AS _host, split(concat('^', path, '$'), '') AS _path FROM __THIS__")
    grams, hashed = [], []
    for part in ("host", "path"):
        for n in GRAMS:
            grams.append(NGram(n=n, inputCol=f"_{part}", outputCol=f"_{part}{n}"))
            hashed.append(HashingTF(numFeatures=FEATURES, binary=True, inputCol=f"_{part}{n}", outputCol=f"_{part}{n}_tf"))
    joined = VectorAssembler(inputCols=[h.getOutputCol() for h in hashed], outputCol="_grams")
    model = LogisticRegression(
        featuresCol="_grams", labelCol="blocked", probabilityCol="_probability", predictionCol="_prediction",
        rawPredictionCol="_raw", regParam=1e-2, maxIter=50,
    )
    return Pipeline(stages=[letters, *grams, *hashed, joined, model]).fit(labelled)


def judge_urls(urls: DataFrame, rules: dict[str, str], model: PipelineModel | None, id_col: str, url_col: str) -> DataFrame:
    """One row per URL: its id, ``host``, ``path``, the ``rule`` that fits, ``verdict`` and ``blocked`` (the
    model's probability, null without a model).

    A null URL or one without ``://`` has an empty host and path.  Without a
    model, URLs that no rule covers are allowed.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    parts = urls.select(F.col(id_col).alias("_id"), host.alias("host"), path.alias("path"))
    if model is None:
        scored = parts.withColumn("blocked", F.lit(None).cast("double"))
    else:
        from pyspark.ml.functions import vector_to_array

        scored = model.transform(parts).withColumn("blocked", vector_to_array("_probability")[1])
    blocking = [r for r, verdict in rules.items() if verdict == "block"]
    learnt = F.when(F.col("blocked") >= 0.5, "block").otherwise("allow")
    return (
        scored.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
        .select(F.col("_id").alias(id_col), "host", "path", "rule",
                F.when(F.col("rule").isNull(), learnt).when(F.col("rule").isin(blocking), "block").otherwise("allow").alias("verdict"), "blocked")
    )
