"""Log messages that can be handed on: access keys get pseudonyms, network addresses are blanked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.config import materialize

KEY_LENGTH = 40
#: At most this many keys that stand away from the marks are compared in the scan; more are joined.
KEYS_IN_SCAN = 1000
_NAMED_KEY = "(?<=Access: |for key )[A-Za-z0-9]+"
_LONG_WORD = f"(?<![A-Za-z0-9])[A-Za-z0-9]{{{KEY_LENGTH}}}(?![A-Za-z0-9])"
_ADDRESS = "(?<=IP: )[0-9.]+"
_MARKS = ("Access: ", "for key ")


def pseudonym(key: Column, salt: str = "") -> Column:
    """The same forty hexadecimal digits for the same key and salt, in every run."""
    return F.substring(F.sha2(F.concat(F.lit(salt), key), 256), 1, KEY_LENGTH)


def _names_key(message: Column) -> Column:
    """Does ``message`` hold one of the marks before a key?  Most don't, and plain search is quicker than a pattern."""
    return message.contains(_MARKS[0]) | message.contains(_MARKS[1])


def _rewritten(message: Column, keys: Column, salt: str) -> Column:
    """``message`` with pseudonyms for the words after 'Access: ' and 'for key ' and for all words in ``keys``."""
    blanked = F.when(message.contains("IP: "), F.regexp_replace(message, _ADDRESS, "0.0.0.0")).otherwise(message)
    suspect = f"{_NAMED_KEY}|{_LONG_WORD}"

    def replaced(words: Column) -> Column:
        def piece(gap: Column, i: Column) -> Column:
            word = F.get(words, i)
            # The word before may be the first part of a mark.
            before = F.concat(F.coalesce(F.get(words, i - 1), F.lit("")), gap)
            secret = before.endswith(_MARKS[0]) | before.endswith(_MARKS[1]) | F.array_contains(keys, word)
            return F.concat(gap, F.coalesce(F.when(secret, pseudonym(word, salt)).otherwise(word), F.lit("")))

        return F.array_join(F.transform(F.split(blanked, suspect), piece), "")

    # The array of one element gives the words a name, so they are looked for once.
    renamed = F.transform(F.array(F.regexp_extract_all(blanked, F.lit(suspect), F.lit(0))), replaced)[0]
    return F.when(_names_key(message) | (F.size(keys) > 0), renamed).otherwise(blanked)


def _strays(logs: DataFrame, own: Column, long_words: Column) -> DataFrame:
    """Keys that some messages name after a mark (``own``) and others hold elsewhere, from one scan."""
    named = F.transform(own, lambda word: F.struct(word.alias("__key"), F.lit(True).alias("named")))
    other = F.transform(F.array_except(long_words, own), lambda word: F.struct(word.alias("__key"), F.lit(False).alias("named")))
    words = logs.select(F.inline(F.concat(named, other)))
    return words.groupBy("__key").agg(F.max("named").alias("key"), F.min("named").alias("only")).filter("key and not only").select("__key")


def _join_strays(logs: DataFrame, text: Column, long_words: Column, strays: DataFrame) -> DataFrame:
    """``logs`` with the ``strays`` that each message holds as ``__strays``; messages without a long word take no part in the join."""
    may_hold = F.coalesce(F.size(long_words) > 0, F.lit(False))
    open_rows = logs.filter(may_hold)
    held = open_rows.select(text.alias("__text"), F.explode(long_words).alias("__key")).join(strays, "__key", "left_semi")
    held = held.groupBy("__text").agg(F.collect_set("__key").alias("__strays"))
    joined = open_rows.join(held, text == F.col("__text"), "left").drop("__text")
    return logs.filter(~may_hold).withColumn("__strays", F.lit(None).cast("array<string>")).unionByName(joined)


def shareable(logs: DataFrame, message: str = "operation_part", salt: str = "") -> DataFrame:
    """``logs`` with pseudonyms for access keys and '0.0.0.0' for network addresses in ``message``.

    A key is the word after 'Access: ' or 'for key '.  A key of forty
    characters is also replaced where it stands elsewhere, in any row; other
    words of that length, such as commit hashes, stay.  One scan finds the keys
    that stand elsewhere, usually few, and a second one rewrites the messages.
    """
    text, none = F.col(message), F.array().cast("array<string>")
    found = F.when(_names_key(text), F.regexp_extract_all(text, F.lit(_NAMED_KEY), F.lit(0))).otherwise(none)
    # A key may stand after its marker and again elsewhere in one message.
    own = F.filter(found, lambda key: F.length(key) == KEY_LENGTH)
    long_words = F.regexp_extract_all(text, F.lit(_LONG_WORD), F.lit(0))

    strays = materialize(_strays(logs, own, long_words))
    few = [row[0] for row in strays.limit(KEYS_IN_SCAN + 1).collect()]
    if len(few) > KEYS_IN_SCAN:
        rows = _join_strays(logs, text, long_words, strays)
    else:
        rows = logs.withColumn("__strays", F.filter(long_words, lambda word: word.isin(few)) if few else none)
    keys = rows.withColumn("__keys", F.concat(own, F.coalesce("__strays", none)))
    return keys.withColumn(message, _rewritten(text, F.col("__keys"), salt)).select(*logs.columns)
