"""Tag generators: each ad event yields weighted tags describing its user.

A generator is a column expression giving one tag text (or NULL for none)
per event.  :func:`event_tags` applies any list of them plus the keyword tags
in a single ``posexplode``, so the log is scanned once and no Python runs per
row; stop words are removed with one (broadcast when proven small) anti join.
Users extend the tag set by passing their own :class:`TagGenerator`.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import not_blank, utf16_length
from adpulse.operators.joins import is_small, join_lookup


@dataclass(frozen=True)
class TagGenerator:
    """A named tag rule: ``tag()`` builds a string column, NULL meaning no tag."""

    name: str
    inputs: tuple[str, ...]
    tag: Callable[[], Column]


# Device codes: operating system by client id, network by exact type name and
# carrier by exact operator name; anything else takes the last code.
OS_CODES = [(1, "D00010001"), (2, "D00010002"), (3, "D00010003")]
OS_OTHER = "D00010004"
NETWORK_CODES = [("Wifi", "D00020001"), ("4G", "D00020002"), ("3G", "D00020003"),
                 ("2G", "D00020004")]
NETWORK_OTHER = "D00020005"
# China Mobile, China Unicom, China Telecom.
CARRIER_CODES = [("移动", "D00030001"), ("联通", "D00030002"), ("电信", "D00030003")]
CARRIER_OTHER = "D00030004"

# Keyword pieces shorter or longer than this many UTF-16 units give no tag.
KEYWORD_MIN_LENGTH = 3
KEYWORD_MAX_LENGTH = 8
KEYWORD_SEPARATOR = r"\|"

# Column holding the dictionary name of an event's app id, if joined in.
DICT_NAME_COL = "_dict_name"


def _prefixed(prefix: str, c: Column) -> Column:
    return F.concat(F.lit(prefix), c)


def _coded(column: str, codes, other: str) -> Column:
    expr = None
    for value, code in codes:
        cond = F.col(column) == F.lit(value)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(other))


def ad_slot_type_tag() -> Column:
    """``LC`` + slot type, two digits at least (``LC09``, ``LC123``); none below 1."""
    t = F.col("adspacetype")
    return F.when(t >= 1, _prefixed("LC", F.format_string("%02d", t)))


def ad_slot_name_tag() -> Column:
    """``LN`` + the slot type name when it is not blank."""
    n = F.col("adspacetypename")
    return F.when(not_blank(n), _prefixed("LN", n))


def channel_tag() -> Column:
    """``CN`` + the ad platform provider id, also for 0."""
    return _prefixed("CN", F.col("adplatformproviderid").cast("string"))


def app_tag() -> Column:
    """``APP`` + the app name: own non-blank name, else the dictionary name of a
    non-blank app id (even when empty), else the app id; none when both are blank.
    """
    name, appid = F.col("appname"), F.col("appid")
    resolved = (F.when(not_blank(name), name)
                .when(not_blank(appid), F.coalesce(F.col(DICT_NAME_COL), appid)))
    return _prefixed("APP", resolved)


def device_os_tag() -> Column:
    return _coded("client", OS_CODES, OS_OTHER)


def network_tag() -> Column:
    return _coded("networkmannername", NETWORK_CODES, NETWORK_OTHER)


def carrier_tag() -> Column:
    return _coded("ispname", CARRIER_CODES, CARRIER_OTHER)


def province_tag() -> Column:
    p = F.col("provincename")
    return F.when(not_blank(p), _prefixed("ZP", p))


def city_tag() -> Column:
    c = F.col("cityname")
    return F.when(not_blank(c), _prefixed("ZC", c))


AD_SLOT_TYPE = TagGenerator("ad_slot_type", ("adspacetype",), ad_slot_type_tag)
AD_SLOT_NAME = TagGenerator("ad_slot_name", ("adspacetypename",), ad_slot_name_tag)
CHANNEL = TagGenerator("channel", ("adplatformproviderid",), channel_tag)
APP = TagGenerator("app", ("appid", "appname", DICT_NAME_COL), app_tag)
DEVICE_OS = TagGenerator("device_os", ("client",), device_os_tag)
NETWORK = TagGenerator("network", ("networkmannername",), network_tag)
CARRIER = TagGenerator("carrier", ("ispname",), carrier_tag)
PROVINCE = TagGenerator("province", ("provincename",), province_tag)
CITY = TagGenerator("city", ("cityname",), city_tag)

# The event-level generators, in tag order; keywords and business areas are
# multi-valued and handled by event_tags and the geo operators.
DEFAULT_GENERATORS: tuple[TagGenerator, ...] = (
    AD_SLOT_TYPE, AD_SLOT_NAME, CHANNEL, APP, DEVICE_OS, NETWORK, CARRIER, PROVINCE, CITY,
)
LOCATION_GENERATORS: tuple[TagGenerator, ...] = (PROVINCE, CITY)


def with_dictionary_names(log: DataFrame, app_dict: DataFrame) -> DataFrame:
    """Join the dictionary name of each row's app id as ``_dict_name``.

    Only rows whose own name is blank need it, but a broadcast hash join on a
    proven-small dictionary costs one lookup per row and keeps a single pass.
    """
    names = app_dict.select("appid", F.col("appname").alias(DICT_NAME_COL))
    return join_lookup(log, names, "appid")


def generator_inputs(generators, keywords: bool) -> list[str]:
    cols: list[str] = []
    for g in generators:
        for c in g.inputs:
            if c not in cols:
                cols.append(c)
    if keywords and "keywords" not in cols:
        cols.append("keywords")
    return cols


def event_items(events: DataFrame, keys: list[str], stopwords: DataFrame | None,
                generators=DEFAULT_GENERATORS, keywords: bool = True,
                extra: Column | None = None, extra_name: str = "item") -> DataFrame:
    """``[*keys, tag, <extra_name>]``: every tag occurrence of every event, in one explode.

    Single-valued generator tags, keyword pieces and, when given, the items
    of the array column ``extra`` (for example an event's map cell or its
    business areas) are laid out in one array and exploded once, so the
    events are read in a single pass.  A row carries either a ``tag`` or an
    extra item, never both.  A keyword piece gives ``K`` + piece when its
    UTF-16 length is 3 to 8 and it is not exactly a stop word; repeats stay.
    """
    n = len(generators)
    cols = list(keys)
    parts = []
    if generators:
        cols.append(F.array(*[g.tag() for g in generators]).alias("_tags"))
        parts.append(F.col("_tags"))
    if keywords:
        cols.append(F.split(F.coalesce(F.col("keywords"), F.lit("")), KEYWORD_SEPARATOR, -1)
                    .alias("_pieces"))
        parts.append(F.col("_pieces"))
    if extra is not None:
        cols.append(F.coalesce(extra, F.array().cast("array<string>")).alias("_extra"))
        parts.append(F.col("_extra"))
    if not parts:
        raise ValueError("no generator, keywords or extra items to explode")
    # Per-event arrays are built once in their own projection; the explode
    # and the per-item tests below only read them.
    laid_out = events.select(*cols)
    if keywords:
        laid_out = laid_out.withColumn("_npieces", F.size("_pieces"))
    arr = F.concat(*parts) if len(parts) > 1 else parts[0]
    carried = list(keys) + (["_npieces"] if keywords else [])
    exploded = laid_out.select(*carried, F.posexplode(arr).alias("_pos", "_val"))
    n_pieces = F.col("_npieces") if keywords else None
    pos, val = F.col("_pos"), F.col("_val")
    if n_pieces is not None:
        is_keyword = (pos >= F.lit(n)) & (pos < F.lit(n) + n_pieces)
        is_extra = pos >= F.lit(n) + n_pieces
    else:
        is_keyword = F.lit(False)
        is_extra = pos >= F.lit(n)
    piece_ok = utf16_length(val).between(KEYWORD_MIN_LENGTH, KEYWORD_MAX_LENGTH)
    tag = (F.when(is_extra, F.lit(None).cast("string"))
           .when(is_keyword, F.when(piece_ok, _prefixed("K", val)))
           .otherwise(val))
    items = (exploded
             .select(*keys, tag.alias("tag"),
                     F.when(is_extra, val).alias(extra_name),
                     F.when(is_keyword, val).alias("_word"))
             .where(F.col("tag").isNotNull() | F.col(extra_name).isNotNull()))
    if keywords and stopwords is not None:
        items = drop_stop_words(items, stopwords, word_col="_word")
    return items.drop("_word")


def event_tags(events: DataFrame, keys: list[str], stopwords: DataFrame | None,
               generators=DEFAULT_GENERATORS, keywords: bool = True) -> DataFrame:
    """``[*keys, tag, weight]``: one row per generated tag occurrence, weight 1."""
    items = event_items(events, keys, stopwords, generators, keywords)
    return items.select(*keys, "tag", F.lit(1).alias("weight"))


def drop_stop_words(rows: DataFrame, stopwords: DataFrame, word_col: str = "word",
                    small: bool | None = None) -> DataFrame:
    """Remove rows whose ``word_col`` exactly equals a stop word; NULL words stay.

    A proven-small list is broadcast, so no row moves.  A large list is
    joined by shuffle on (has word, word or salt): rows without a word get a
    hash of the whole row instead of NULL, so they spread over all
    partitions and, flagged as word-less, can never match a stop word.
    ``small`` overrides the size check.
    """
    stop = stopwords.select(F.col("word").alias("_stop")).where(F.col("_stop").isNotNull()).distinct()
    if small is None:
        small = is_small(stop)
    if small:
        return rows.join(F.broadcast(stop), F.col(word_col) == F.col("_stop"), "left_anti")
    has_word = F.col(word_col).isNotNull()
    salt = F.xxhash64(*rows.columns).cast("string")
    keyed = rows.withColumns({"_isword": has_word,
                              "_stopkey": F.when(has_word, F.col(word_col)).otherwise(salt)})
    side = stop.select(F.lit(True).alias("_isword"), F.col("_stop").alias("_stopkey"))
    return keyed.join(side, ["_isword", "_stopkey"], "left_anti").drop("_isword", "_stopkey")


def keyword_words(events: DataFrame, keys: list[str], stopwords: DataFrame) -> DataFrame:
    """``[*keys, word]``: each non-empty keyword piece that is not a stop word."""
    pieces = events.select(*keys, F.explode(F.split(F.col("keywords"), KEYWORD_SEPARATOR, -1))
                           .alias("word")).where(F.col("word") != F.lit(""))
    return drop_stop_words(pieces, stopwords, word_col="word")


def single_generator_tags(events: DataFrame, keys: list[str], generator: TagGenerator) -> DataFrame:
    """``[*keys, tag, weight]`` of one single-valued generator."""
    return (events.select(*keys, generator.tag().alias("tag"))
            .where(F.col("tag").isNotNull()).withColumn("weight", F.lit(1)))


def keyword_tags(events: DataFrame, keys: list[str], stopwords: DataFrame) -> DataFrame:
    """``[*keys, tag, weight]`` of the keyword generator alone."""
    return event_tags(events, keys, stopwords, generators=(), keywords=True)
