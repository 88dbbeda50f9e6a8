"""How people and skills hang together: who answers whom, and which tags share questions.

Both views need no votes. Authority within a tag follows answers: a person
ranks high when people of authority have their questions answered by them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsage.functions.columns import split_tags
from tagsage.sources.snapshots import work_root

DAMPING = 0.85
#: Steps between two looks at how far the ranks still move.
STEPS_PER_LOOK = 4


def answer_links(posts: DataFrame) -> DataFrame:
    """``tag, asker, answerer, answers``: how many questions of ``asker`` in the tag
    ``answerer`` answered. Each post counts once, however often its row is
    repeated; posts without an owner and answers to oneself don't count."""
    owned = posts.where(F.col("owner_id").isNotNull()).dropDuplicates(["post_id"])
    questions = owned.where((F.col("post_type") == "1") & F.col("tags").isNotNull()).select(
        F.col("post_id").alias("parent_id"), F.col("owner_id").alias("asker"), F.array_distinct(split_tags("tags")).alias("_tags")
    )
    answers = owned.where(F.col("post_type") == "2").select("parent_id", F.col("owner_id").alias("answerer"))
    pairs = answers.join(questions, "parent_id").where(F.col("asker") != F.col("answerer"))
    return pairs.select(F.explode("_tags").alias("tag"), "asker", "answerer").groupBy("tag", "asker", "answerer").agg(
        F.count(F.lit(1)).alias("answers")
    )


def network_people(links: DataFrame) -> DataFrame:
    """``tag, user_id, answers, asked``: the links to and from everyone with a link in a tag."""
    none = F.lit(0).cast("bigint")
    ends = links.select("tag", F.col("answerer").alias("user_id"), "answers", none.alias("asked")).unionByName(
        links.select("tag", F.col("asker").alias("user_id"), none.alias("answers"), F.col("answers").alias("asked"))
    )
    return ends.groupBy("tag", "user_id").agg(F.sum("answers").alias("answers"), F.sum("asked").alias("asked"))


def network_flows(links: DataFrame, people: DataFrame) -> DataFrame:
    """``tag, user_id, answerer, share, answers_too``: what share of the authority of the
    asker ``user_id`` goes to ``answerer``, and whether that asker answers others too."""
    askers = people.where("asked > 0").select("tag", "user_id", "asked", (F.col("answers") > 0).alias("answers_too"))
    return links.withColumnRenamed("asker", "user_id").join(askers, ["tag", "user_id"]).select(
        "tag", "user_id", "answerer", (F.col("answers") * DAMPING / F.col("asked")).alias("share"), "answers_too"
    )


def circling_flows(flows: DataFrame, people: DataFrame) -> DataFrame:
    """The ``flows`` between people who both ask and answer in the tag. Authority can
    only go round in circles there; any other flow carries it once."""
    both = people.where("asked > 0 AND answers > 0").select("tag", F.col("user_id").alias("answerer"))
    return flows.where("answers_too").join(both, ["tag", "answerer"], "left_semi").select("tag", "user_id", "answerer", "share")


def _received(flows: DataFrame, senders: DataFrame, amount: str) -> DataFrame:
    """``tag, user_id, _moved``: what each answerer gets if the senders pass on ``amount``."""
    return flows.join(senders.select("tag", "user_id", F.col(amount).alias("_amount")), ["tag", "user_id"]).groupBy(
        "tag", F.col("answerer").alias("user_id")
    ).agg(F.sum(F.col("share") * F.col("_amount")).alias("_moved"))


def network_ranks(links: DataFrame, tolerance: float = 1e-5, max_looks: int = 40) -> DataFrame:
    """``tag, user_id, answers, authority`` of everyone with a link in a tag.

    Authority is the share of time a reader spends with a user who follows links
    from asker to answerer, each as likely as its count, and who starts again
    at a random user of the tag after 15% of the steps and where no link leads on.
    A tag's authorities sum to 1.

    Starting again adds the same amount to everybody, so it is left to the final
    scaling, and users without links onward need no special care. What remains is
    a sum over walks of growing length. Most people only ask or only answer:
    the former receive nothing and the latter pass nothing on, so each of their links
    is followed once, before or after the steps. The steps are for those who do both.
    Each step passes on only what the step before brought. It ends when, in every tag,
    the steps shrink evenly, so that the rest of the sum is known, or have shrunk to
    nothing. Work is keyed by tag and user, so a hot tag is spread over all tasks.
    """
    work_root(links.sparkSession)
    nothing = F.lit(0.0)
    links = links.checkpoint()
    people = network_people(links).checkpoint()
    flows = network_flows(links, people).checkpoint()
    once = flows.where("NOT answers_too").groupBy("tag", F.col("answerer").alias("user_id")).agg(F.sum("share").alias("_once"))
    people = people.join(once, ["tag", "user_id"], "left").select("*", (1 + F.coalesce("_once", nothing)).alias("start")).drop("_once").checkpoint()
    circling = circling_flows(flows, people).checkpoint()
    state = people.where("asked > 0 AND answers > 0").select(
        "tag", "user_id", F.col("start").alias("total"), F.col("start").alias("step"), F.col("start").alias("before")
    )
    for _ in range(max_looks):
        for _ in range(STEPS_PER_LOOK):
            state = state.join(_received(circling, state.where("step > 0"), "step"), ["tag", "user_id"], "left").select(
                "tag", "user_id", (F.col("total") + F.coalesce("_moved", nothing)).alias("total"),
                F.coalesce("_moved", nothing).alias("step"), F.col("step").alias("before"),
            )
        state = state.checkpoint()
        shrink = state.groupBy("tag").agg(F.coalesce(F.try_divide(F.sum("step"), F.sum("before")), nothing).alias("_ratio"))
        measured = state.join(shrink, "tag")
        uneven = F.abs(F.col("step") - F.col("_ratio") * F.col("before")) / ((1 - F.col("_ratio")) * F.col("total"))
        if (measured.agg(F.max(uneven)).first()[0] or 0.0) <= tolerance:
            break
    else:
        raise RuntimeError(f"authorities still move after {max_looks * STEPS_PER_LOOK} steps")
    rest = F.col("step") * F.col("_ratio") / (1 - F.col("_ratio"))
    settled = measured.select("tag", "user_id", (F.col("total") + rest).alias("total"))
    scores = people.join(_received(flows.where("answers_too"), settled, "total"), ["tag", "user_id"], "left").select(
        "tag", "user_id", "answers", (F.col("start") + F.coalesce("_moved", nothing)).alias("_score")
    ).checkpoint()
    sums = scores.groupBy("tag").agg(F.sum("_score").alias("_sum"))
    return scores.join(sums, "tag").select("tag", "user_id", "answers", (F.col("_score") / F.col("_sum")).alias("authority"))


def related_tags(posts: DataFrame) -> DataFrame:
    """``tag, related_tag, questions, share``: how many questions carry both tags, and
    which share of the questions with ``tag`` that is.

    Pairs are made within each question's own tag list, so no tag is joined with
    itself; a tag paired with itself counts its questions. Each question counts once.
    """
    tags = posts.where((F.col("post_type") == "1") & F.col("tags").isNotNull()).dropDuplicates(["post_id"]).select(
        F.array_distinct(split_tags("tags")).alias("_tags")
    )
    pairs = tags.select(F.explode("_tags").alias("tag"), "_tags").select("tag", F.explode("_tags").alias("related_tag"))
    counts = pairs.groupBy("tag", "related_tag").agg(F.count(F.lit(1)).alias("questions"))
    totals = counts.where("tag = related_tag").select("tag", F.col("questions").alias("_all"))
    return counts.where("tag != related_tag").join(totals, "tag").select(
        "tag", "related_tag", "questions", (F.col("questions") / F.col("_all")).alias("share")
    )
