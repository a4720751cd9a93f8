"""Real-time recommendation scoring, expressed as joins over whole batches.

When a user rates a movie m:

1. history H is the user's 21 most recent (movie, score) entries;
2. candidates C are the 20 movies most similar to m that the user never rated;
3. for each candidate c, evidence E(c) is the entries of H whose movie has
   similarity above 0.6 with c (no edge means 0);
4. r(c) = sum(sim * score) / |E(c)| + log2(max(pos, 1)) - log2(max(neg, 1)),
   where pos counts evidence scores above 3 and neg the rest.

Every step is a join or a bounded ranking over all events at once: history,
candidates and evidence per user are bounded (21, 20 and 420 rows).  Similarity
lookups join one row for each movie, which holds all its neighbours, so they never
make a row for every neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ranking import nest_recs, top_k
from reelrank.operators.factors import ITEM_SIMILARITY_SQL, lists_for_all, neighbours, similarity_of
from reelrank.sources.history import IMPORT_RECENT_RATINGS_SQL
from reelrank.sources.logs import RATING_EVENTS_SQL

HISTORY_SIZE = 21
CANDIDATES = 20
MIN_SIM = 0.6
LIKE_ABOVE = 3.0


def recent_ratings(ratings: DataFrame, n: int = HISTORY_SIZE) -> DataFrame:
    """Each user's n newest stored ratings: timestamp desc (nulls last), mid desc, score desc."""
    order = [F.desc_nulls_last("timestamp"), F.desc("mid"), F.desc_nulls_last("score")]
    return top_k(ratings, ["uid"], order, n, "age").select("uid", "mid", "score", "age")


def merge_history(events: DataFrame, cached: DataFrame, n: int = HISTORY_SIZE) -> DataFrame:
    """A user's n newest entries: all events first (newest event time first), then cached ones.

    ``events`` has (uid, mid, score, timestamp); ``cached`` has (uid, mid,
    score, age).  Sort keys: source (event before cache), then event time,
    mid and score descending for events; cached entries keep their age order.
    """
    ev = events.select("uid", "mid", "score", F.lit(0).alias("_src"), F.col("timestamp").alias("_t"),
                       F.lit(0).alias("_age"))
    ca = cached.select("uid", "mid", "score", F.lit(1).alias("_src"), F.lit(None).cast("long").alias("_t"),
                       F.col("age").alias("_age"))
    is_event = F.col("_src") == 0
    order = [F.asc("_src"), F.desc("_t"), F.desc(F.when(is_event, F.col("mid"))),
             F.desc(F.when(is_event, F.col("score"))), F.asc("_age"), F.desc("mid"), F.desc("score")]
    return top_k(ev.unionByName(ca), ["uid"], order, n, "age").select("uid", "mid", "score", "age")


def newest_events(events: DataFrame) -> DataFrame:
    """Each user's newest event (timestamp, mid, score all descending).

    A ``max`` over a struct is a partial aggregate, so a busy user is reduced
    map-side.
    """
    newest = events.groupBy("uid").agg(
        F.max(F.struct("timestamp", "mid", "score")).alias("_n"))
    return newest.select("uid", F.col("_n.mid").alias("mid"), F.col("_n.score").alias("score"),
                         F.col("_n.timestamp").alias("timestamp"))


def event_neighbours(events: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per event and edge leaving the event's movie."""
    return (events.select("partition", "offset", "uid", "mid")
            .join(edges, "mid")
            .select("partition", "offset", "uid", "rid", "sim"))


def top_unseen_similar(newest: DataFrame, near: DataFrame, seen: DataFrame, k: int = CANDIDATES) -> DataFrame:
    """For each user's newest movie, the k most similar movies the user never rated.

    Seen movies are removed before the limit.  ``near`` is ``neighbours`` of the edges and
    ``seen`` has (uid, mid), repeats allowed.  A user stays one row until its k movies are known.
    """
    known = seen.groupBy("uid").agg(F.collect_set("mid").alias("known"))
    looked_up = newest.select("uid", "mid").join(known, "uid", "left").join(near, F.col("mid") == F.col("movie"))
    unseen = F.array_except("near", F.coalesce("known", F.array().cast("array<bigint>")))
    best = F.transform(F.slice(unseen, 1, k), lambda rid: F.struct(rid.alias("rid"), similarity_of(rid).alias("sim")))
    return (looked_up.select("uid", F.posexplode(best).alias("at", "e"))
            .select("uid", "e.rid", "e.sim", (F.col("at") + 1).alias("rank")))


def candidate_evidence(candidates: DataFrame, history: DataFrame, near: DataFrame,
                       min_sim: float = MIN_SIM) -> DataFrame:
    """Pair each candidate with the user's recent entries of movies similar to it.

    ``near`` is ``neighbours`` of the edges.  A candidate takes the ids of the user's recent
    movies along and keeps those among its neighbours.  A missing edge counts as similarity
    0, so this is exact for any ``min_sim >= 0``.  NaN similarities never pass.
    """
    recent = history.groupBy("uid").agg(F.collect_set("mid").alias("recent"))
    looked_up = candidates.select("uid", "rid").join(recent, "uid").join(near, F.col("rid") == F.col("movie"))
    similar = F.transform(F.array_intersect("near", "recent"),
                          lambda mid: F.struct(mid.alias("mid"), similarity_of(mid).alias("sim")))
    return (looked_up.select("uid", "rid", F.inline(similar))
            .where((F.col("sim") > min_sim) & ~F.isnan("sim"))
            .join(history.select("uid", "mid", "score", "age"), ["uid", "mid"])
            .select("uid", "rid", "age", "mid", "sim", "score"))


def score_candidates(evidence: DataFrame, like_above: float = LIKE_ABOVE) -> DataFrame:
    """r = mean(sim * score) + log2(max(pos, 1)) - log2(max(neg, 1)) per (uid, rid)."""
    pos = F.count_if(F.col("score") > like_above)
    neg = F.count_if(~(F.col("score") > like_above))
    agg = evidence.groupBy("uid", "rid").agg(
        F.avg(F.col("sim") * F.col("score")).alias("_mean"), pos.alias("_pos"), neg.alias("_neg"))
    r = (F.col("_mean") + F.log2(F.greatest(F.col("_pos"), F.lit(1)))
         - F.log2(F.greatest(F.col("_neg"), F.lit(1))))
    return agg.select("uid", "rid", r.alias("r"))


def recs_for_users(users: DataFrame, scored: DataFrame) -> DataFrame:
    """One row per user with its scored list, r desc then rid asc; empty when nothing scored."""
    return lists_for_all(users, nest_recs(scored, "uid"))


def realtime_recs(events: DataFrame, cached: DataFrame, stored_seen: DataFrame, edges: DataFrame) -> DataFrame:
    """The real-time lists after all ``events``: one row per user with an event.

    ``events`` has (uid, mid, score, timestamp); ``cached`` is decoded history
    (uid, mid, score, age); ``stored_seen`` is (uid, mid) of stored ratings; ``edges``
    is (mid, rid, sim) or the stored lists.
    """
    history = merge_history(events, cached)
    seen = stored_seen.select("uid", "mid").unionByName(events.select("uid", "mid"))
    near = neighbours(edges)
    candidates = top_unseen_similar(newest_events(events), near, seen)
    scored = score_candidates(candidate_evidence(candidates, history, near))
    return recs_for_users(events, scored)


def backfill_recs(ratings: DataFrame, edges: DataFrame) -> DataFrame:
    """Real-time style lists for every user, from stored ratings alone.

    The newest rating picks the candidates (timestamp, mid, score descending,
    nulls last); seen is every rated movie; history is the 21 newest ratings
    with a score.
    """
    key = F.struct(F.col("timestamp").isNotNull(), F.col("timestamp"), F.col("mid"),
                   F.col("score").isNotNull(), F.col("score"))
    newest = ratings.groupBy("uid").agg(F.max(F.struct(key.alias("k"), F.col("mid").alias("mid"))).alias("_n")) \
        .select("uid", F.col("_n.mid").alias("mid"))
    history = recent_ratings(ratings.where(F.col("score").isNotNull()))
    near = neighbours(edges)
    candidates = top_unseen_similar(newest, near, ratings.select("uid", "mid"))
    scored = score_candidates(candidate_evidence(candidates, history, near))
    return recs_for_users(ratings, scored)


# Reference SQL (DuckDB) over views named like the input tables.

RECENT_RATINGS_SQL = """
SELECT uid, mid, score, age FROM (
  SELECT uid, mid, score, CAST(row_number() OVER (PARTITION BY uid ORDER BY timestamp DESC NULLS LAST, mid DESC,
                                                   score DESC NULLS LAST) AS INT) AS age
  FROM ratings) WHERE age <= 21
"""

HISTORY_EXPORT_SQL = """
SELECT 'uid:' || uid AS key, list(mid || ':' || CAST(score AS VARCHAR) ORDER BY age) AS entries FROM (
  SELECT uid, mid, score, row_number() OVER (PARTITION BY uid ORDER BY timestamp DESC NULLS LAST, mid DESC,
                                             score DESC) AS age
  FROM ratings WHERE score IS NOT NULL) WHERE age <= 21 GROUP BY uid
"""

_EDGES_SQL = f"edges AS ({ITEM_SIMILARITY_SQL})"
_EVENTS_SQL = f"events AS ({RATING_EVENTS_SQL})"
_HISTORY_SQL = f"""
history AS (SELECT * FROM (
  SELECT uid, mid, score, CAST(row_number() OVER (PARTITION BY uid ORDER BY src, t DESC,
                                                   CASE WHEN src = 0 THEN mid END DESC,
                                                   CASE WHEN src = 0 THEN score END DESC, cached_age,
                                                   mid DESC, score DESC) AS INT) AS age
  FROM (SELECT uid, mid, score, 0 AS src, timestamp AS t, 0 AS cached_age FROM events
        UNION ALL
        SELECT uid, mid, score, 1, NULL, age FROM ({IMPORT_RECENT_RATINGS_SQL}))) WHERE age <= 21)
"""
_CANDIDATES_SQL = """
newest AS (
  SELECT uid, mid FROM (SELECT uid, mid, row_number() OVER (PARTITION BY uid ORDER BY timestamp DESC, mid DESC,
                                                              score DESC) AS rn FROM events) WHERE rn = 1),
seen AS (SELECT uid, mid FROM ratings UNION SELECT uid, mid FROM events),
candidates AS (
  SELECT uid, rid, sim, rank FROM (
    SELECT n.uid, e.rid, e.sim, CAST(row_number() OVER (PARTITION BY n.uid ORDER BY e.sim DESC, e.rid) AS INT) AS rank
    FROM newest n JOIN edges e ON e.mid = n.mid
    WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.uid = n.uid AND s.mid = e.rid)) WHERE rank <= 20)
"""
_EVIDENCE_SQL = """
evidence AS (
  SELECT c.uid, c.rid, h.age, h.mid, e.sim, h.score
  FROM candidates c JOIN history h ON h.uid = c.uid JOIN edges e ON e.mid = c.rid AND e.rid = h.mid
  WHERE e.sim > 0.6)
"""
_SCORED_SQL = """
scored AS (
  SELECT uid, rid, avg(sim * score) + log2(greatest(count(*) FILTER (WHERE score > 3), 1))
                                    - log2(greatest(count(*) FILTER (WHERE NOT (score > 3)), 1)) AS r
  FROM evidence GROUP BY uid, rid)
"""

EVENT_NEIGHBOURS_SQL = f"""
WITH {_EDGES_SQL}, {_EVENTS_SQL}
SELECT v.partition, v."offset", v.uid, e.rid, e.sim FROM events v JOIN edges e ON e.mid = v.mid
"""

TOP_UNSEEN_SIMILAR_SQL = f"WITH {_EDGES_SQL}, {_EVENTS_SQL}, {_CANDIDATES_SQL} SELECT * FROM candidates"

CANDIDATE_EVIDENCE_SQL = f"""
WITH {_EDGES_SQL}, {_EVENTS_SQL}, {_HISTORY_SQL}, {_CANDIDATES_SQL}, {_EVIDENCE_SQL}
SELECT * FROM evidence
"""

SCORE_CANDIDATES_SQL = f"""
WITH {_EDGES_SQL}, {_EVENTS_SQL}, {_HISTORY_SQL}, {_CANDIDATES_SQL}, {_EVIDENCE_SQL}, {_SCORED_SQL}
SELECT * FROM scored
"""

REALTIME_RECS_SQL = f"""
WITH {_EDGES_SQL}, {_EVENTS_SQL}, {_HISTORY_SQL}, {_CANDIDATES_SQL}, {_EVIDENCE_SQL}, {_SCORED_SQL}
SELECT u.uid, coalesce(l.recs, []) AS recs
FROM (SELECT DISTINCT uid FROM events) u
LEFT JOIN (SELECT uid, list({{'rid': rid, 'r': r}} ORDER BY r DESC, rid) AS recs FROM scored GROUP BY uid) l USING (uid)
"""

FORMAT_STREAM_RECS_SQL = f"""
WITH {_EDGES_SQL}, {_EVENTS_SQL}, {_HISTORY_SQL}, {_CANDIDATES_SQL}, {_EVIDENCE_SQL}, {_SCORED_SQL}
SELECT u.uid, coalesce(l.recs, '') AS recs
FROM (SELECT DISTINCT uid FROM events) u
LEFT JOIN (SELECT uid, string_agg(rid || ':' || printf('%.6f', round(r, 6) + 0.0), '|' ORDER BY r DESC, rid) AS recs
           FROM scored GROUP BY uid) l USING (uid)
"""

UPDATE_USER_HISTORY_SQL = f"""
WITH {_EVENTS_SQL}, {_HISTORY_SQL} SELECT uid, mid, score, age FROM history WHERE age <= 21
"""

SEEN_MOVIES_STATE_SQL = f"""
WITH {_EVENTS_SQL} SELECT uid, mid FROM ratings UNION SELECT uid, mid FROM events
"""

BACKFILL_STREAM_RECS_SQL = f"""
WITH {_EDGES_SQL},
newest AS (
  SELECT uid, mid FROM (SELECT uid, mid, row_number() OVER (PARTITION BY uid ORDER BY timestamp DESC NULLS LAST,
                                                              mid DESC, score DESC NULLS LAST) AS rn FROM ratings)
  WHERE rn = 1),
seen AS (SELECT DISTINCT uid, mid FROM ratings),
history AS (
  SELECT * FROM (SELECT uid, mid, score, row_number() OVER (PARTITION BY uid ORDER BY timestamp DESC NULLS LAST,
                                                               mid DESC, score DESC) AS age
                 FROM ratings WHERE score IS NOT NULL) WHERE age <= 21),
candidates AS (
  SELECT uid, rid, sim FROM (
    SELECT n.uid, e.rid, e.sim, row_number() OVER (PARTITION BY n.uid ORDER BY e.sim DESC, e.rid) AS rank
    FROM newest n JOIN edges e ON e.mid = n.mid
    WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.uid = n.uid AND s.mid = e.rid)) WHERE rank <= 20),
{_EVIDENCE_SQL}, {_SCORED_SQL}
SELECT u.uid, coalesce(l.recs, []) AS recs
FROM (SELECT DISTINCT uid FROM ratings) u
LEFT JOIN (SELECT uid, list({{'rid': rid, 'r': r}} ORDER BY r DESC, rid) AS recs FROM scored GROUP BY uid) l USING (uid)
"""
