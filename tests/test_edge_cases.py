"""Edge cases of parsing, attribution, word cleaning and ranking."""

from __future__ import annotations

from pyspark.sql import functions as F

from postpulse.functions import posts as P
from postpulse.operators import posts as ops
from postpulse.operators import ranking, terms
from postpulse.plans import analytics
from postpulse.streaming.jobs import BATCH, _window_keys

from batches import messages, post, stop_words


def attributed(spark, bodies, **kw):
    return ops.attribute_posts(_window_keys(ops.decode_messages(messages(spark, bodies, **kw)))
                               .where("NOT corrupt"))


def test_payload_length_boundary(spark):
    kept = ops.message_payloads(messages(spark, ["0123456789", "01234567890", None]))
    assert [r.value for r in kept.collect()] == ["01234567890"]


def test_first_rule_only(spark):
    posts = attributed(spark, [post("1", rules=("r1", "r2"), text="x")])
    assert [(r.rule_id, r.rule_count) for r in posts.collect()] == [("r1", 2)]


def test_numeric_rule_id_keeps_digits(spark):
    body = '{"data":{"id":"7"},"matching_rules":[{"id":1862891083110018146}]}'
    assert [r.rule_id for r in attributed(spark, [body]).collect()] == ["1862891083110018146"]


def test_corrupt_bodies_set_aside(spark):
    bodies = ['{"data":{"id":"1","text":"cut', '{"data":{"id":"2","public_metrics":{"like_count":"5"}},'
              '"matching_rules":[{"id":"r"}]}', '{"errors":[{"title":"disconnect"}]}',
              '[{"data":{"id":"3"}}]']
    corrupt = ops.corrupt_messages(messages(spark, bodies))
    assert sorted(r.record_id for r in corrupt.collect()) == [1, 2, 4]


def test_message_fates(spark):
    bodies = ["\r\n", '{"data":{"id":"1"', '{"errors":[{"title":"x"}]}', '{"data":null,"matching_rules":[]}',
              post("5", rules=()), post("6")]
    fates = {r.record_id: r.fate for r in ops.message_fate(messages(spark, bodies)).collect()}
    assert fates == {1: "short", 2: "corrupt", 3: "no_data", 4: "no_data", 5: "no_rule", 6: "post"}


def test_empty_references_count_as_tweet(spark):
    posts = attributed(spark, [post("1", referenced_tweets=[]), post("2", referenced_tweets=[{"type": "Quoted"}])])
    assert sorted(r.t for r in posts.select(P.post_type().alias("t")).collect()) == ["tweet", "tweet"]


def test_null_language_is_not_bucketed(spark):
    posts = attributed(spark, [post("1", lang=None), post("2", lang="en"), post("3", lang="EN")])
    out = analytics.tweet_languages(posts, stop_words(spark), BATCH).collect()
    assert [(r.en_count, r.in_count, r.other_count) for r in out] == [(1, 0, 1)]


def test_all_four_clients(spark):
    sources = ["Twitter Web App", "Twitter for iPhone", "Twitter for Android", "Twitter Web App ", None]
    posts = attributed(spark, [post(str(i), source=s) for i, s in enumerate(sources)])
    out = analytics.tweet_sources(posts, stop_words(spark), BATCH).collect()
    assert [(r.web_count, r.iphone_count, r.android_count, r.other_count) for r in out] == [(1, 1, 1, 1)]


def test_word_cleaning(spark):
    text = "ab,. ab., ab;: ab\ncd RT: a. @x &y rt"
    posts = attributed(spark, [post("1", text=text, lang="fr")])
    words = sorted(r.w for r in posts.select(F.explode(P.post_words(F.col("data.text"))).alias("w")).collect())
    assert words == sorted(["ab", "ab.", "ab;", "ab\ncd"])


def test_text_without_language_gives_no_words(spark):
    posts = attributed(spark, [post("1", text="hello world")])
    assert analytics.tweet_words(posts, stop_words(spark), BATCH).count() == 0


def test_unicode_lower_casing(spark):
    posts = attributed(spark, [post("1", entities={"hashtags": [{"tag": "İSTANBUL"}, {"tag": "ΟΔΟΣ"}]})])
    names = sorted(r.name for r in analytics.tweet_hashtags(posts, stop_words(spark), BATCH).collect())
    assert names == sorted(["İSTANBUL".lower(), "ΟΔΟΣ".lower()])


def test_ties_break_by_name_then_rule(spark):
    bodies = [post(str(i), rules=(f"r{i % 2}",), entities={"hashtags": [{"tag": f"t{i // 2:03d}"}]})
              for i in range(120)]
    out = analytics.tweet_hashtags(attributed(spark, bodies), stop_words(spark), BATCH).collect()
    assert sorted((r.name, r.rule_id) for r in out) == [
        (f"t{j:03d}", f"r{k}") for j in range(50) for k in (0, 1)]


def test_pipe_terms_keep_their_place(spark):
    bodies = [post(str(i), text=" ".join(["a|b"] + [f"w{j:03d}" for j in range(i, 100)]), lang="fr")
              for i in range(100)] + [post("x", text="a|b", lang="fr")]
    out = analytics.tweet_words(attributed(spark, bodies), stop_words(spark), BATCH)
    assert out.count() == 99
    counted = terms.counted_words(attributed(spark, bodies), stop_words(spark), BATCH)
    kept = ranking.top_terms(ranking.count_terms(counted, BATCH), BATCH, keep_pipe_terms=True)
    assert kept.count() == 100


def test_first_hundred_points_by_arrival(spark):
    bodies = [post(str(i), geo={"coordinates": {"coordinates": [float(i), 1.0]}}) for i in range(150)]
    seconds = [9.0 - i * 0.05 for i in range(150)]
    posts = attributed(spark, bodies, seconds=seconds)
    out = analytics.tweet_geolocations(posts, stop_words(spark), BATCH).collect()
    assert sorted(r.long for r in out) == [float(i) for i in range(50, 150)]


def test_redelivered_post_takes_two_places(spark):
    metrics = {"retweet_count": 1, "reply_count": 0, "like_count": 9, "quote_count": 0}
    zero = {"retweet_count": 0, "reply_count": 0, "like_count": 0, "quote_count": 0}
    bodies = [post("1", public_metrics=metrics), post("1", public_metrics=metrics), post("2", public_metrics=zero)]
    out = analytics.tweet_popularities(attributed(spark, bodies), stop_words(spark), BATCH).collect()
    assert sorted((r.tweet_id, r.popularity) for r in out) == [("1", 10), ("1", 10)]


def test_record_copies_count_once(spark):
    body = post("1", entities={"hashtags": [{"tag": "a"}]})
    posts = attributed(spark, [body, body], record_ids=[5, 5])
    out = analytics.tweet_hashtags(posts, stop_words(spark), BATCH).collect()
    assert [(r.name, r["count"]) for r in out] == [("a", 1)]


def test_metrics_under_two_rules(spark):
    m = {"retweet_count": 1, "reply_count": 2, "like_count": 3}
    bodies = [post("1", rules=("r1",), public_metrics=m), post("2", rules=("r2",), public_metrics=m)]
    out = analytics.tweet_metrics(attributed(spark, bodies), stop_words(spark), BATCH).collect()
    assert sorted((r.rule_id, r.retweet_count, r.reply_count, r.like_count, r.quote_count) for r in out) == [
        ("r1", 1, 2, 3, 0), ("r2", 1, 2, 3, 0)]
