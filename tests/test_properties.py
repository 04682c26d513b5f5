"""Random batches against a plain-Python count of the same rules.

The posts are made up for the test: random rules, hashtags in random case,
reference types, and repeated records.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postpulse.operators import posts as ops
from postpulse.plans import analytics
from postpulse.streaming.jobs import BATCH, _window_keys

from batches import messages, post, stop_words

TAGS = ["Alpha", "beta", "GAMMA", "İz", "ΟΔΟΣ", "a|b"]
REFS = [None, "retweeted", "quoted", "replied_to", "Quoted", "other"]

one_post = st.fixed_dictionaries({
    "rules": st.lists(st.sampled_from(["r1", "r2", "r3"]), min_size=1, max_size=3),
    "tags": st.lists(st.sampled_from(TAGS).map(lambda t: t.upper() if len(t) % 2 else t), max_size=4),
    "ref": st.sampled_from(REFS),
    "copies": st.integers(min_value=1, max_value=2),
})


def brute_force(batch):
    types, tags = Counter(), Counter()
    kinds = {"retweeted": "retweet", "quoted": "quote", "replied_to": "replied_to"}
    for p in batch:
        rule = p["rules"][0]
        types[(rule, kinds.get(p["ref"], "tweet"))] += 1
        for name in {t.lower() for t in p["tags"]}:
            tags[(name, rule)] += 1
    return types, tags


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(one_post, min_size=1, max_size=25))
def test_counts_match_brute_force(spark, batch):
    bodies, ids = [], []
    for i, p in enumerate(batch):
        refs = [{"type": p["ref"]}] if p["ref"] else []
        body = post(str(i), rules=p["rules"], referenced_tweets=refs,
                    entities={"hashtags": [{"tag": t} for t in p["tags"]]})
        bodies += [body] * p["copies"]
        ids += [i] * p["copies"]
    posts = ops.attribute_posts(_window_keys(ops.decode_messages(messages(spark, bodies, record_ids=ids)))
                                .where("NOT corrupt"))
    types, tags = brute_force(batch)
    stops = stop_words(spark)

    got_types = Counter()
    for r in analytics.tweet_types(posts, stops, BATCH).collect():
        for kind, col in (("tweet", "tweet_count"), ("retweet", "retweet_count"),
                          ("quote", "quote_count"), ("replied_to", "reply_count")):
            if r[col]:
                got_types[(r.rule_id, kind)] = r[col]
    assert got_types == types

    got_tags = {(r.name, r.rule_id): r["count"] for r in analytics.tweet_hashtags(posts, stops, BATCH).collect()}
    expected = {k: v for k, v in tags.items() if "|" not in k[0]}
    assert got_tags == expected
    per_rule = Counter(p["rules"][0] for p in batch)
    assert all(c <= per_rule[rule] for (_, rule), c in got_tags.items())
