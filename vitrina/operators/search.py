"""Many catalog searches answered at once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The product texts that a search looks into.
SEARCHED = ("name", "description", "material")
# Length of the character sequences that searches and products are joined on.
GRAM = 3


def _grams(n: int) -> Callable[[Column], Column]:
    """All sequences of ``n`` characters of a text, from its letters put beside themselves ``n`` times."""

    def of(text: Column) -> Column:
        letters = F.filter(F.split(text, ""), lambda c: c != "")
        grams = letters
        for k in range(1, n):
            grams = F.zip_with(grams, F.slice(letters, k + 1, F.size(letters)), lambda a, b: F.concat(a, b))
        return F.filter(grams, lambda g: g.isNotNull())

    return of


def search_many(products: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, product_id) of every product that a search for ``terms.term`` lists.

    A product matches if its name, description or material contains the term in
    any case; ``%`` and ``_`` in a term are wildcards, a backslash is literal.
    A term can only match products that hold all of its trigrams, so it is
    joined on the one that the fewest products have, and only those products
    are compared with it.  Terms without three letters in a row use pairs or
    single letters; a term of wildcards alone is compared with every product.
    NULL terms match nothing, repeated ones count once.

    The trigrams of all products outgrow the products by far, so whatever comes
    of them is joined by a shuffle, once only the trigrams that searches use
    are left.
    """
    texts = products.select(F.col("id").alias("product_id"), *SEARCHED)
    every = F.concat(F.array(F.lit("")), *(_grams(n)(F.lower(F.coalesce(c, F.lit("")))) for c in SEARCHED for n in range(1, GRAM + 1)))
    held = texts.select("product_id", F.explode(F.array_distinct(every)).alias("gram"))

    wanted = terms.where("term is not null").select("term").distinct().withColumn("pieces", F.split(F.lower("term"), "[%_]"))
    longest = F.array_max(F.transform("pieces", F.length))
    of_size = F.when(longest == 0, F.array(F.lit("")))
    for n in range(1, GRAM + 1):
        in_pieces = F.flatten(F.transform("pieces", _grams(n)))
        of_size = of_size.when((longest == n) if n < GRAM else (longest >= n), in_pieces)
    asked = wanted.select("term", F.explode(F.array_distinct(of_size)).alias("gram"))
    common = held.join(asked.select("gram").distinct(), "gram", "left_semi").groupBy("gram").agg(F.count("*").alias("n"))
    rarest = asked.join(common, "gram", "left").groupBy("term").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram")).alias("key")).select("term", "key.gram")

    pattern = F.concat(F.lit("%"), F.replace("term", F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    wild = F.col("term").rlike("[%_]")
    matches = F.lit(False)
    for c in SEARCHED:
        match = F.when(wild, F.call_function("like", F.lower(c), F.lower("pattern"))).otherwise(F.contains(F.lower(c), F.lower("term")))
        matches = matches | F.coalesce(match, F.lit(False))
    used = held.join(rarest.select("gram").distinct(), "gram", "left_semi")
    return (
        used.join(rarest.hint("merge"), "gram").select("term", "product_id").join(texts.hint("merge"), "product_id")
        .withColumn("pattern", pattern).where(matches).select("term", "product_id")
    )


def search_suggestions(products: DataFrame) -> DataFrame:
    """(term, products, in_stock): each word of active products' names and materials and what a search for it lists."""
    active = products.where("is_active")
    word = F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "name", "material")), F.lit(r"[\p{L}\p{N}]{3,}"), F.lit(0)))
    found = search_many(active, active.select(word.alias("term")))
    return found.join(active.select(F.col("id").alias("product_id"), "stock").hint("merge"), "product_id").groupBy("term").agg(
        F.count("*").alias("products"), F.count(F.when(F.col("stock") > 0, 1)).alias("in_stock"))
