"""Finding benchmark questions in texts, re-parameterised ones included.

Numbers, names and units are replaced with typed placeholders, so that "Ann
has 3 apples" and "Tom has 7 apples" share one template.  Windows of five
template words are hash-joined between texts and benchmark items.  As capital
letters mark names, a copy in other letter case has another template; so each
window is also hashed in lower case, with placeholders for numbers and units
only, and either form counts.  A text
leaks an item when it holds at least 80 % of the item's windows and fills the
item's slots consistently: each value of the item always with the same value.
A text may hold an item several times with other values; one consistent
occurrence is enough.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 5
LEAST_SHARE = 0.8
# Size up to which window tables are broadcast; larger ones are joined by a shuffle.
BROADCAST_BYTES = 16 << 20
WINDOW_BYTES = 64

NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
UNITS = ("%", "$", "€", "£", "mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "sec", "min", "h", "hr", "kmh", "mph",
         "inch", "inches", "feet", "ft", "miles", "yards", "pounds", "lbs", "ounces", "dollars", "cents", "euros",
         "seconds", "minutes", "hours", "days", "weeks", "months", "years", "meters", "metres", "kilometers", "grams",
         "kilograms", "liters", "litres", "degrees", "percent")
PUNCTUATION = ".,;:!?\"'()[]{}«»“”„¿¡…"


def words(text: Column) -> Column:
    """Words of a text between white space, without the punctuation around them."""
    bare = F.transform(F.split(text, r"\s+"), lambda w: F.btrim(w, F.lit(PUNCTUATION)))
    return F.filter(bare, lambda w: w != "")


def template(spoken: Column, names: bool = True) -> Column:
    """Words with typed placeholders for numbers, units and, with ``names``, capitalised words; others in lower case."""
    def slot(word: Column) -> Column:
        small = F.lower(word)
        typed = F.when((word >= "0") & (word < ":"), NUMBER).when(small.isin(*UNITS), UNIT)
        return (typed.when(small != word, NAME) if names else typed).otherwise(small)
    return F.transform(spoken, slot)


def window_hashes(canonical: Column) -> Column:
    """Hashes of all windows of template words; none for a shorter text."""
    starts = F.sequence(F.lit(1), F.size(canonical) - WINDOW_WORDS + 1)
    return F.when(F.size(canonical) >= WINDOW_WORDS,
                  F.transform(starts, lambda i: F.xxhash64(*[F.element_at(canonical, i + k) for k in range(WINDOW_WORDS)])))


def _hashed(texts: DataFrame) -> DataFrame:
    """``id``, the words of each text as ``spoken``, its templates ``canonical`` and ``plain`` (without names) and their windows."""
    spoken = texts.select("id", words(F.col("text")).alias("spoken"))
    templates = spoken.withColumns({"canonical": template(F.col("spoken")), "plain": template(F.col("spoken"), names=False)})
    return templates.withColumns({"windows": window_hashes(F.col("canonical")), "plain_windows": window_hashes(F.col("plain"))})


# The outer forms of explode keep Spark from computing all windows once more to filter empty arrays first.
def _windows(texts: DataFrame) -> DataFrame:
    """``id`` and hash of every window in either form, one row each."""
    hashes = _hashed(texts).select("id", F.array_distinct(F.concat("windows", "plain_windows")).alias("windows"))
    return hashes.select("id", F.explode_outer("windows").alias("window")).where("window is not null")


def _asked_windows(items: DataFrame) -> DataFrame:
    """``item_id``, the window of its template as ``asked_window`` and each form of it as ``window``."""
    pairs = _hashed(items).select("id", F.explode_outer(F.arrays_zip("windows", "plain_windows")).alias("pair")).where("pair is not null")
    return pairs.select(F.col("id").alias("item_id"), F.col("pair.windows").alias("asked_window"),
                        F.explode(F.array("pair.windows", "pair.plain_windows")).alias("window")).distinct()


def _placed_windows(texts: DataFrame) -> DataFrame:
    """Every window in either form with its place.

    Returns ``id``, ``window``, ``own_window`` (of the template with names),
    ``at``, and the window's words as ``spoken`` and ``canonical``, null without a slot.
    """
    part = lambda column, i: F.slice(column, i + 1, WINDOW_WORDS)

    def cut(windows: str, canonical: str) -> Column:
        slotted = lambda i: F.exists(part(canonical, i), lambda word: word.startswith("<"))
        return F.transform(windows, lambda w, i: F.struct(
            w.alias("window"), F.get("windows", i).alias("own_window"), i.alias("at"),
            F.when(slotted(i), part("spoken", i)).alias("spoken"), F.when(slotted(i), part(canonical, i)).alias("canonical")))

    other = F.filter(cut("plain_windows", "plain"), lambda c: c["window"] != c["own_window"])
    return (_hashed(texts).select("id", F.concat(cut("windows", "canonical"), other).alias("cut"))
            .select("id", F.explode_outer("cut").alias("cut")).where("cut is not null").select("id", "cut.*"))


def _bounded(table: DataFrame, rows: int, row_bytes: int = WINDOW_BYTES) -> DataFrame:
    return F.broadcast(table) if rows * row_bytes <= BROADCAST_BYTES else table


def find_leaks(texts: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a text and a benchmark item that it contains.

    Returns ``id``, ``item_id``, ``window_share`` (of the item's distinct
    template windows found in the text, letter case aside) and ``slot_agreement`` (share of slot
    fillings that follow the usual value for that item value, in the text's most
    consistent occurrence of the item; 1 for an item without slots).  Both are at least ``LEAST_SHARE``.  Null texts,
    items of fewer than five words and rows with a null id match nothing.
    Repeated rows of one id count as one text.
    """
    texts = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    items = items.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).where("id is not null")
    asked = _asked_windows(items).persist()
    n_asked = asked.count()
    sizes = asked.groupBy("item_id").agg(F.countDistinct("asked_window").alias("n_windows"))
    found = (_windows(texts).join(_bounded(asked, n_asked), "window")
             .groupBy("id", "item_id").agg(F.countDistinct("asked_window").alias("n_found"))
             .join(_bounded(sizes, n_asked), "item_id")
             .select("id", "item_id", (F.col("n_found") / F.col("n_windows")).alias("window_share"))
             .where(F.col("window_share") >= LEAST_SHARE).checkpoint())
    asked.unpersist()
    agreement = _slot_agreement(texts, items, found)
    pairs = found.join(agreement, ["id", "item_id"], "left").fillna(1.0, ["slot_agreement"])
    return pairs.where(F.col("slot_agreement") >= LEAST_SHARE).select("id", "item_id", "window_share", "slot_agreement")


def _occurrences(offset: Column, n_places: Column) -> Column:
    """Keys of the occurrences of an item to which a window may belong, by its offset to the item.

    Offsets of one occurrence differ by a few words where a name or number has
    more words than the item's.  Ranges of half an item's length, dealt out
    twice with a shift, hold them together and keep adjoining occurrences
    apart.  The last key stands for the text as a whole.
    """
    width = F.greatest(F.floor(n_places / 2), F.lit(1))
    ranges = [F.floor(offset / width), F.floor((offset + F.floor(width / 2)) / width), F.lit(0).cast("long")]
    return F.array(*[F.struct(F.lit(i).alias("kind"), r.alias("range")) for i, r in enumerate(ranges)])


def _slot_agreement(texts: DataFrame, items: DataFrame, pairs: DataFrame) -> DataFrame:
    """How consistently each text fills the slots of the items it matches, in the occurrence that does so best."""
    n_pairs = pairs.count()
    suspects = _bounded(pairs.select("id").distinct(), n_pairs)
    said = _placed_windows(texts.join(suspects, "id", "left_semi")).drop("own_window")
    suspected = _bounded(pairs.select(F.col("item_id").alias("id")).distinct(), n_pairs)
    asked = _placed_windows(items.join(suspected, "id", "left_semi")).select(
        F.col("id").alias("item_id"), "window", F.col("own_window").alias("asked_window"), F.col("at").alias("asked_at"), F.col("spoken").alias("asked")).distinct()
    sizes = asked.groupBy("item_id").agg(F.countDistinct("asked_window").alias("n_windows"), (F.max("asked_at") + WINDOW_WORDS).alias("n_places"))
    met = (said.join(_bounded(pairs.select("id", "item_id"), n_pairs), "id").join(asked, ["item_id", "window"])
           .join(_bounded(sizes, n_pairs), "item_id")
           .withColumn("occurrence", F.explode(_occurrences(F.col("at") - F.col("asked_at"), F.col("n_places")))))
    slots = F.filter(F.arrays_zip("canonical", "asked", "spoken"), lambda slot: slot["canonical"].startswith("<"))
    # Windows without slots stay as rows without a filling, for they count towards the share.
    fillings = (met.select("id", "item_id", "occurrence", "n_windows", "asked_window", F.explode_outer(slots).alias("slot"))
                .groupBy("id", "item_id", "occurrence", "n_windows", "slot.canonical", "slot.asked", "slot.spoken")
                .agg(F.count("slot").alias("n"), F.collect_set("asked_window").alias("windows")))
    values = (fillings.groupBy("id", "item_id", "occurrence", "n_windows", "canonical", "asked")
              .agg(F.max("n").alias("usual"), F.sum("n").alias("n"), F.flatten(F.collect_list("windows")).alias("windows")))
    whole = (values.groupBy("id", "item_id", "occurrence", "n_windows")
             .agg(F.sum("usual").alias("usual"), F.sum("n").alias("n"), F.array_distinct(F.flatten(F.collect_list("windows"))).alias("windows"))
             .where(F.size("windows") >= LEAST_SHARE * F.col("n_windows")))
    return whole.groupBy("id", "item_id").agg(F.max(F.when(F.col("n") > 0, F.col("usual") / F.col("n")).otherwise(1.0)).alias("slot_agreement"))


def drop_leaking(texts: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``texts`` that contain no benchmark item."""
    leaking = find_leaks(texts, items, id_col, text_col).select(F.col("id").alias("__leaking")).distinct()
    return texts.join(leaking, texts[id_col] == leaking["__leaking"], "left_anti")
