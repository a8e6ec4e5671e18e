"""What viewers like: titles with the same admirers, and recommendations.

Recommendations come from a factor model with tastes.  A predicted score is the
mean of all scores, plus how far the viewer and the title lie above it, plus how
well the title's factors fit the viewer's taste, one of ``TASTES`` groups of
viewers with similar factors.  Viewers of one taste rank all titles alike, so
each taste is ranked once and a viewer reads only as far down that list as ten
titles plus those already rated reach.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.overlaps import close_sets
from tallyflow.operators.ranking import global_positions, top_n_per_group
from tallyflow.plans.ratings import counted_ratings, films, ratings
from tallyflow.workspace import new_folder

# --- titles liked together --------------------------------------------------------------------


def films_liked_together(spark: SparkSession, tables_dir: str, threshold: float = 4.0, k: int = 10) -> DataFrame:
    """For every title the ``k`` others that share the largest part of their admirers with it.

    Counts are exact.  Shares are compared as quotients of whole numbers below
    2^26, which differ as doubles whenever they differ at all.
    """
    titles = films(spark, tables_dir).select("movie_id", "title")
    liked = counted_ratings(spark, tables_dir).where(F.col("score") >= threshold).select("user_id", "movie_id").distinct()
    folder = new_folder(spark, "likes")
    liked.join(titles, "movie_id", "left_semi").write.parquet(folder)
    likes = spark.read.parquet(folder)

    alike = close_sets(likes, "movie_id", "user_id", k)
    best = top_n_per_group(alike, ["movie_id"], [F.desc("similarity"), F.asc("other_id")], k)
    names = titles.select(F.col("movie_id").alias("other_id"), F.col("title").alias("other_title"))
    return best.join(names, "other_id").select("movie_id", "rank", "other_id", "other_title", "shared", "similarity")


FILMS_LIKED_TOGETHER_SQL = """
WITH likes AS (SELECT DISTINCT user_id, movie_id FROM ratings JOIN films USING (movie_id) WHERE score BETWEEN 4 AND 5),
admirers AS (SELECT movie_id, count(*) AS n FROM likes GROUP BY movie_id),
pairs AS (SELECT a.movie_id, b.movie_id AS other_id, count(*) AS shared
          FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
alike AS (SELECT p.*, shared / (a.n + b.n - shared) AS similarity
          FROM pairs p JOIN admirers a USING (movie_id) JOIN admirers b ON b.movie_id = other_id)
SELECT alike.movie_id, (row_number() OVER w)::INT AS rank, other_id, title AS other_title, shared::BIGINT AS shared, similarity
FROM alike JOIN films f ON f.movie_id = other_id
WINDOW w AS (PARTITION BY alike.movie_id ORDER BY similarity DESC, other_id)
QUALIFY row_number() OVER w <= 10
"""

# --- recommendations ----------------------------------------------------------------------------

#: Groups of viewers that rank titles alike; factors of a title; ratings that outweigh a prior at the mean.
TASTES, FACTORS, PRIOR = 20, 8, 25.0
#: Part of the ratings, the latest, that is held out to judge the model; error of a quantile in time.
HELD_OUT, QUANTILE_ERROR = 0.1, 0.001
#: Length of the first part of a taste's list, as a multiple of the titles asked for; few viewers need more.
SHORT_LIST = 8


@dataclass
class TasteModel:
    """A mean score, ``viewers`` (``user_id, lean, taste``), ``titles`` (``movie_id, lift``) and ``fits`` (``taste, movie_id, fit``)."""

    mean: float
    viewers: DataFrame
    titles: DataFrame
    fits: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` of viewers and titles with ``predicted``; the unknown count as average."""
        known = pairs.join(self.viewers, "user_id", "left").join(self.titles, "movie_id", "left").join(self.fits, ["taste", "movie_id"], "left")
        parts = [F.coalesce(c, F.lit(0.0)) for c in ("lean", "lift", "fit")]
        return known.withColumn("predicted", parts[0] + (F.lit(self.mean) + parts[1] + parts[2])).drop("taste", "lean", "lift", "fit")


def _saved(df: DataFrame, label: str) -> DataFrame:
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def learn_tastes(scores: DataFrame) -> TasteModel:
    """Learn from ``scores`` (``user_id, movie_id, score``), one for each viewer and title."""
    mean = scores.agg(F.avg("score")).first()[0] or 0.0
    above = F.sum("rest") / (F.count(F.lit(1)) + PRIOR)
    rest = scores.withColumn("rest", F.col("score") - mean)
    # The factor model takes 32-bit ids.
    numbered = lambda df, key, name: _saved(global_positions(df, [F.asc(key)], name).withColumn(name, F.col(name).cast("int")), name)
    titles = numbered(_saved(rest.groupBy("movie_id").agg(above.alias("lift")), "title-lifts"), "movie_id", "item")
    rest = rest.join(titles, "movie_id").withColumn("rest", F.col("rest") - F.col("lift"))
    leans = numbered(_saved(rest.groupBy("user_id").agg(above.alias("lean")), "viewer-leans"), "user_id", "user")
    rest = rest.join(leans, "user_id").select("user", "item", (F.col("rest") - F.col("lean")).cast("float").alias("rest"))
    rest, items, titles = _saved(rest, "rests"), titles.select("item", "movie_id"), titles.select("movie_id", "lift")
    if rest.isEmpty():
        return TasteModel(mean, leans.select("user_id", "lean", F.lit(0).alias("taste")), titles, titles.select(F.lit(0).alias("taste"), "movie_id", F.lit(0.0).alias("fit")))

    model = ALS(rank=FACTORS, maxIter=5, regParam=0.3, userCol="user", itemCol="item", ratingCol="rest", seed=3).fit(rest)
    vectors = model.userFactors.select(F.col("id").alias("user"), array_to_vector(F.col("features").cast("array<double>")).alias("features"))
    groups = KMeans(k=TASTES, maxIter=10, seed=3).fit(vectors)
    viewers = groups.transform(vectors).select("user", F.col("prediction").alias("taste")).join(leans, "user")
    centres = F.array(*[F.array(*map(F.lit, c.tolist())) for c in groups.clusterCenters()])
    fit = lambda centre: F.aggregate(F.zip_with(centre, "features", lambda a, b: a * b), F.lit(0.0).cast("double"), lambda s, x: s + x)
    fits = model.itemFactors.select(F.col("id").alias("item"), F.posexplode(F.transform(centres, fit)).alias("taste", "fit"))
    fits = fits.join(items, "item").select("taste", "movie_id", "fit")
    return TasteModel(mean, _saved(viewers.select("user_id", "lean", "taste"), "viewers"), titles, _saved(fits, "fits"))


def standing_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest counted rating of each viewer and title in ``films``; the higher of two at once."""
    latest = F.max(F.struct("rated_at", "score")).alias("latest")
    known = counted_ratings(spark, tables_dir).join(films(spark, tables_dir).select("movie_id"), "movie_id", "left_semi")
    return known.groupBy("user_id", "movie_id").agg(latest).select("user_id", "movie_id", "latest.*")


def recommend(model: TasteModel, seen: DataFrame, k: int = 10) -> DataFrame:
    """For every viewer of the model the ``k`` titles with the highest prediction that are not in ``seen``.

    ``seen`` holds viewers and titles, repeats allowed.  Most viewers find
    ``k`` titles at the head of their taste's list, so only ratings of the
    titles there are shuffled.  The others, who have seen n titles, read the
    first n + k places.
    """
    scored = model.fits.join(model.titles, "movie_id").select("taste", "movie_id", (F.lit(model.mean) + F.col("lift") + F.col("fit")).alias("score"))
    ordered = global_positions(scored, [F.asc("taste"), F.desc("score"), F.asc("movie_id")])
    starts = F.broadcast(ordered.groupBy("taste").agg(F.min("pos").alias("start"), F.count(F.lit(1)).alias("titles")))
    listed = ordered.join(starts, "taste").select("taste", (F.col("pos") - F.col("start")).alias("place"), "movie_id", "score")

    head = _saved(listed.where(F.col("place") < SHORT_LIST * k), "list-heads")
    taken = seen.join(F.broadcast(head.select("movie_id").distinct()), "movie_id", "left_semi").join(model.viewers.select("user_id", "taste"), "user_id")
    taken = taken.join(F.broadcast(head), ["taste", "movie_id"]).groupBy("user_id").agg(F.collect_set("place").alias("taken"))
    places = F.sequence(F.lit(0).cast("bigint"), F.least(F.lit(SHORT_LIST * k), "titles") - 1)
    unseen = F.slice(F.array_except(places, F.coalesce("taken", F.array().cast("array<bigint>"))), 1, k)
    viewers = model.viewers.join(taken, "user_id", "left").join(starts, "taste").select("user_id", "lean", "taste", "titles", unseen.alias("unseen"))
    viewers = _saved(viewers, "unseen-places")
    ends = (F.size("unseen") < k) & (F.col("titles") > SHORT_LIST * k)
    found = viewers.where(~ends).select("user_id", "lean", "taste", F.posexplode("unseen").alias("rank", "place"))
    found = found.withColumn("rank", F.col("rank") + 1).join(F.broadcast(head), ["taste", "place"])

    busy = viewers.where(ends).drop("unseen")
    seen = seen.join(busy, "user_id", "left_semi")
    far = F.least(F.coalesce("n", F.lit(0)) + k, "titles")
    reading = busy.join(seen.groupBy("user_id").agg(F.count_distinct("movie_id").alias("n")), "user_id", "left")
    reading = reading.select("user_id", "lean", "taste", F.explode(F.sequence(F.lit(0).cast("bigint"), far - 1)).alias("place"))
    open_titles = reading.join(listed, ["taste", "place"]).join(seen, ["user_id", "movie_id"], "left_anti")
    best = found.unionByName(top_n_per_group(open_titles, ["user_id"], [F.asc("place")], k))
    return best.select("user_id", "rank", "movie_id", (F.col("lean") + F.col("score")).alias("predicted"))


def split_in_time(scores: DataFrame, part: float = HELD_OUT) -> tuple[DataFrame, DataFrame]:
    """The earlier ``scores`` and the latest ``part`` of them, by ``rated_at``, then viewer and title.

    Two quantiles enclose the last of the earlier rows, so only the rows between them are sorted.
    """
    total = scores.count()
    first = int(total * (1 - part))
    if not first:
        return scores.limit(0), scores
    time = F.col("rated_at").cast("double")
    near = [(first - 1) / total - 2 * QUANTILE_ERROR, (first + 1) / total + 2 * QUANTILE_ERROR]
    low, high = scores.select(time.alias("time")).approxQuantile("time", [max(near[0], 0.0), min(near[1], 1.0)], QUANTILE_ERROR)
    before = scores.where(time < low).count()
    between = global_positions(scores.where(time.between(low, high)).select("rated_at", "user_id", "movie_id"), [F.asc("rated_at"), F.asc("user_id"), F.asc("movie_id")])
    last = between.where(F.col("pos") == first - before).first()
    same = F.col("rated_at") == last.rated_at
    after = F.struct("user_id", "movie_id") > F.struct(F.lit(last.user_id).alias("user_id"), F.lit(last.movie_id).alias("movie_id"))
    later = (F.col("rated_at") > last.rated_at) | (same & after)
    return scores.where(~later), scores.where(later)


def held_out_predictions(scores: DataFrame) -> DataFrame:
    """The latest part of the ratings, each predicted from all earlier ones, with the mean of those as ``baseline``."""
    earlier, later = split_in_time(scores)
    model = learn_tastes(earlier)
    later = later.select("user_id", "movie_id", "score", "rated_at")
    return model.predict(later).withColumn("baseline", F.lit(model.mean)).select("user_id", "movie_id", "rated_at", "score", "predicted", "baseline")


def viewer_recommendations(spark: SparkSession, tables_dir: str, held_out: str | None = None) -> DataFrame:
    """Ten titles for every viewer with a counted rating, from those the viewer has not rated.

    Saves the predictions for the latest ratings, made without them, to ``held_out`` (a new folder by default).
    """
    scores = _saved(standing_scores(spark, tables_dir), "standing-scores")
    held_out_predictions(scores).write.parquet(held_out or new_folder(spark, "held-out-ratings"))
    best = recommend(learn_tastes(scores), ratings(spark, tables_dir).select("user_id", "movie_id"))
    return best.join(films(spark, tables_dir).select("movie_id", "title"), "movie_id").select("user_id", "rank", "movie_id", "title", "predicted")
