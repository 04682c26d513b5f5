"""Conversations, lost posts and rule back-tests on small batches that the tests make up, and against plain Python."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
import regex

from postpulse.functions.rules import read_rule
from postpulse.operators.posts import decode_messages
from postpulse.plans import backtest, conversations
from postpulse.session import work_dir
from postpulse.sources.tables import read_archive, read_filter_rules, read_messages

from batches import messages, post


def refers(*ids):
    return {"referenced_tweets": [{"type": "quoted", "id": i} for i in ids]}


def archived(spark, bodies):
    return decode_messages(messages(spark, bodies, record_ids=range(101, 101 + len(bodies))))


def test_threads_reach_over_both_tables(spark):
    stream = messages(spark, [post("30", author_id="a", **refers("200")), post("30", author_id="a", **refers("200")), post("7", **refers(None)),
                              post("8", **refers("8")), '{"data":{"id":"9","referenced_tweets":[{"id":"30"}]'],
                      seconds=[5, 9, 1, 1, 1])
    archive = archived(spark, [post("200", [], author_id="b", **refers("99", "1000")), post("31", author_id="c", **refers("1000"))])
    rows = conversations.threads(conversations.sound_posts(stream, archive), work_dir(spark, "threads")).collect()
    assert [(*r[:4], r.first_seen.second, r.last_seen.second) for r in rows] == [("30", 3, 2, 3, 0, 9)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_threads_equal_a_plain_search(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    posts = conversations.sound_posts(read_messages(spark, tables), read_archive(spark, tables)).collect()
    near = defaultdict(set)
    for p in posts:
        for other in p.refers_to or ():
            if other is not None and other != p.id:
                near[p.id].add(other)
                near[other].add(p.id)
    known, expected, done = {p.id for p in posts}, {}, set()
    for start in near:
        if start not in done:
            group, open_ids = {start}, [start]
            while open_ids:
                new = near[open_ids.pop()] - group
                group |= new
                open_ids += new
            done |= group
            expected[min(group, key=lambda i: (len(i), i))] = (len(group & known), len(group - known))
    rows = conversations.conversation_threads(spark, tables).collect()
    assert len(rows) == len(expected) and {r.thread_id: (r.posts, r.missing) for r in rows} == expected


@pytest.mark.parametrize("body, found", [
    ('{"data":{"id":"1","te', "1"), (' { "x" : [1, {"id":"3"}] , "data" : { "text":"a\\"b", "id" : "2" ', "2"), ('{"data":{"id":"12', None),
    ('{"data":{"id":""}', None), ('{"data":{"id":5,"text"', None), ('{"data":{"referenced_tweets":[{"id":"3"}],"text', None), ('{"id":"4","data":{', None),
    ('{"data":{"n":NaN,"id":"5"}', None), ('{"data":{"n":01,"id":"5"}', None), ('{"data":{"n":1 "id":"5"}', None), ('{"data":{},"x":{"id":"6"}', None),
    ('{"matching_rules":[],"data":{"public_metrics":{"like_count":"7"},"id":"8"}}', "8"), ("[1,2,3,4,5,6]", None), ("", None)])
def test_id_of_broken_body(body, found):
    assert conversations.id_of_broken_body(body) == found


def test_lost_posts_never_arrived_whole(spark):
    cut = lambda pid: f'{{"data":{{"id":"{pid}","text":"cut o'
    stream = messages(spark, [cut("1"), cut("1"), cut("2"), cut("3"), post("2", []), "\r\n", cut("1")], seconds=[3, 1, 0, 0, 0, 0, 1], record_ids=[1, 2, 3, 4, 5, 6, 2])
    rows = conversations.lost(stream, archived(spark, [post("3")])).collect()
    assert [(r.tweet_id, r.records, r.first_seen.second, r.last_seen.second) for r in rows] == [("1", 2, 1, 3)]


@pytest.mark.parametrize("rule, sql", [
    ('(#a OR b OR "c d") lang:en -is:retweet', "( {0} OR {1} OR {2} ) AND {3} AND NOT {4}"), ("a b OR -(c d)", "{0} AND {1} OR NOT ( {2} AND {3} )"),
    ("ORacle or", "{0} AND {1}"), ("", None), ("a OR", None), ("OR a", None), ("(a", None), ("a)", None), ("()", None), ("from:me a", None), ("a --b", None),
    ("a - b", None), ('"..."', None), ('a"b c"', None), ("don't", None), ("is:reply", None)])
def test_rules_are_read_whole_or_not_at_all(rule, sql):
    read = read_rule(rule)
    assert (read and read[0]) == sql


def test_backtest(spark):
    rain = {"text": "Heavy RAIN_storm, heavy rain: Ärger", "lang": "en", "entities": {"hashtags": [{"tag": "Wet"}]}}
    posts = archived(spark, [post("1", ["x", "r1"], **rain), post("2", **rain, referenced_tweets=[{"type": "retweeted"}]), post("3", []), '{"data":null,"matching_rules":[]}'])
    rules = [("r1", '"heavy rain" -is:retweet'), ("r2", "#wet lang:en is:retweet"), ("r3", "-rain"), ("r4", "storm"), ("r5", "ärger lang:EN OR #we"), ("r6", "has:media"),
             ("r7", "rain (storm OR ÄRGER)"), ("r8", None)]
    rows = sorted(tuple(r) for r in backtest.matches_of_rules(posts, rules).collect())
    assert rows == [("r1", 101, True), ("r2", 102, False), ("r3", 103, False), ("r7", 101, False), ("r7", 102, False)]
    assert backtest.matches_of_rules(posts, []).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_equals_plain_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    usual = re.compile(r'\(#(\S+) OR (\S+) OR "([^"]+)"\)(?: lang:(\w+))?( -is:retweet)?')
    rules = {r.rule_id: m for r in read_filter_rules(spark, tables).collect() if (m := usual.fullmatch(r.rule_value))}
    expected = set()
    for p in read_archive(spark, tables).where("data is not null").select("record_id", "data.text", "data.lang", "data.entities.hashtags.tag", "data.referenced_tweets.type").collect():
        words = f" {' '.join(regex.findall(r'[\p{L}\p{M}\p{N}_]+', (p.text or '').lower()))} "
        tags = {t.lower() for t in p.tag or () if t}
        for rule_id, rule in rules.items():
            tag, word, phrase, lang, no_retweet = rule.groups()
            named = tag.lower() in tags or f" {word.lower()} " in words or f" {phrase.lower()} " in words
            if named and lang in (None, p.lang) and not (no_retweet and p.type and p.type[0] == "retweeted"):
                expected.add((rule_id, p.record_id))
    found = {(r.rule_id, r.record_id) for r in backtest.rule_backtest(spark, tables).collect() if r.rule_id in rules}
    assert len(rules) > 20 and expected and found == expected
