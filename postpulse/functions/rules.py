"""Filter rule expressions as Spark conditions on a post.

In an expression white space means "and" and binds tighter than ``OR``; parentheses group and ``-`` negates the term or group
behind it. Terms are ``#tag``, ``lang:code``, ``is:retweet``, a word, or a quoted phrase. These are the precedences of
SQL too, so an expression is rewritten term by term and Spark reads the result.
"""

from __future__ import annotations

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions import posts as P

_WORD = r"[\p{L}\p{M}\p{N}_]+"
_TOKEN = regex.compile(rf'''(?P<space>\s+)|(?P<close>\))|(?P<or>OR)(?=[\s)]|$)|(?P<not>-)?(?:(?P<open>\()
    |(?P<term>\#{_WORD}|lang:[\w-]+|is:retweet|"[^"]*"|{_WORD})(?=[\s)]|$))''', regex.VERBOSE)


def read_rule(expression: str) -> tuple[str, list[str]] | None:
    """The expression as SQL, with {0}, {1} and so on for its terms, and those terms; None if it has anything else in it."""
    sql, terms, depth, at, complete, spaced = [], [], 0, 0, False, True
    while at < len(expression):
        token = _TOKEN.match(expression, at)
        if not token:
            return None
        at = token.end()
        if token["space"]:
            spaced = True
            continue
        if token["close"] or token["or"]:
            if not complete or (token["or"] and not spaced):
                return None
            depth -= bool(token["close"])
            sql.append(")" if token["close"] else "OR")
            complete = bool(token["close"])
        else:
            if complete:
                if not spaced:
                    return None
                sql.append("AND")
            sql.append("NOT" if token["not"] else "")
            if token["open"]:
                sql.append("(")
                depth += 1
            elif token["term"][0] == '"' and not regex.search(_WORD, token["term"]):
                return None
            else:
                sql.append(f"{{{len(terms)}}}")
                terms.append(token["term"])
            complete = not token["open"]
        if depth < 0:
            return None
        spaced = False
    return (" ".join(filter(None, sql)), terms) if complete and not depth else None


def spaced_words(text: Column) -> Column:
    """The text's words in lower case, each between two blanks' places, so that a phrase is a part of the result."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), rf"[^\p{{L}}\p{{M}}\p{{N}}_]+", " ")), F.lit(" "))


def term_holds(term: str, words: str = "words", tags: str = "tags", data: str = "data") -> Column:
    """Whether a post has what the term asks for; false where the field is absent.

    ``words`` names a column of ``spaced_words``, ``tags`` one of lower-case hashtags.
    """
    if term.startswith("#"):
        found = F.array_contains(tags, F.lower(F.lit(term[1:])))
    elif term.startswith("lang:"):
        found = F.col(f"{data}.lang") == term[5:]
    elif term == "is:retweet":
        found = P.reference_type(data) == "retweeted"
    else:
        found = F.contains(F.col(words), spaced_words(F.lit(term)))
    return F.coalesce(found, F.lit(False))
