"""Product catalogue: vector fusion, the index, browsing, QA tables, categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.text import is_blank, url_without_query
from vitrina.functions.vectors import normalise
from vitrina.operators.ingest import first_per_key
from vitrina.operators.similarity import top_k_per_group

# Category vocabulary per merchant; list order decides keyword matches.
CATEGORY_LISTS = {
    "pawsome": ["crocchette", "umido", "lettiera", "guinzaglio", "cuccia", "snack", "antiparassitario", "gioco"],
    "velluto": ["abito", "gonna", "giacca", "maglia", "borsa", "camicia", "pantalone", "cappotto"],
    "cartaverde": ["quaderno", "penna", "agenda", "zaino", "astuccio", "matita", "raccoglitore", "colla"],
}

INDEX_COLUMNS = ["product_id", "merchant", "name", "price", "currency", "url", "text_repr", "embedding"]


def _vector_mean(vectors: Column) -> Column:
    """Component-wise mean of a non-empty array of equally long vectors, in double."""
    zero = F.transform(F.get(vectors, 0), lambda _: F.lit(0.0).cast("double"))
    total = F.aggregate(vectors, zero, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b.cast("double")))
    return F.transform(total, lambda x: x / F.size(vectors))


def _text_and_image_means(vectors: DataFrame) -> DataFrame:
    """Per product with a text vector: the text vector and the mean of its image vectors."""
    text = first_per_key(vectors.filter(F.col("kind") == "text"), ["product_id"], [F.col("vector_id")]).select(
        "product_id", F.col("embedding").alias("text_vec"))
    # A product has a handful of images, so grouping its vectors stays small.
    images = (vectors.filter(F.col("kind") == "image").groupBy("product_id")
              .agg(F.collect_list("embedding").alias("_imgs"))
              .select("product_id", _vector_mean(F.col("_imgs")).alias("image_mean"),
                      F.size("_imgs").alias("n_images")))
    return text.join(images, "product_id", "left").fillna({"n_images": 0})


def _unit(v: Column) -> Column:
    return normalise(v)


def embedding_fusion(vectors: DataFrame) -> DataFrame:
    """normalise((mean of image vectors + text vector) / 2), or the text vector alone."""
    both = _text_and_image_means(vectors)
    fused = F.when(F.col("image_mean").isNotNull(),
                   F.zip_with("image_mean", "text_vec", lambda m, t: (m + t.cast("double")) / 2)) \
        .otherwise(F.transform("text_vec", lambda t: t.cast("double")))
    return both.select("product_id", _unit(fused).alias("embedding"), F.col("n_images").cast("int"))


def embedding_variants(vectors: DataFrame) -> DataFrame:
    """Three rows per product: fused, image_only (text when no image) and text_only."""
    both = _text_and_image_means(vectors)
    fused = F.when(F.col("image_mean").isNotNull(),
                   F.zip_with("image_mean", "text_vec", lambda m, t: (m + t.cast("double")) / 2)) \
        .otherwise(F.transform("text_vec", lambda t: t.cast("double")))
    image_only = F.coalesce(F.col("image_mean"), F.transform("text_vec", lambda t: t.cast("double")))
    variants = F.array(
        F.struct(F.lit("fused").alias("variant"), _unit(fused).alias("embedding")),
        F.struct(F.lit("image_only").alias("variant"), _unit(image_only).alias("embedding")),
        F.struct(F.lit("text_only").alias("variant"), _unit(F.col("text_vec")).alias("embedding")))
    return both.select("product_id", F.inline(variants))


def valid_products(products: DataFrame, images: DataFrame) -> DataFrame:
    """Products with a non-blank name and at least one registered image."""
    counts = images.groupBy("product_id").agg(F.count("*").alias("n_images"))
    return (products.filter(~is_blank("name")).join(counts, "product_id", "inner")
            .select("product_id", "merchant", "name", "description", "price", "currency", "url", "n_images"))


def text_representation(name: Column, description: Column) -> Column:
    """'name. ' followed by the first 200 characters of the description."""
    return F.concat(name, F.lit(". "), F.substring(F.coalesce(description, F.lit("")), 1, 200))


def index_rows(valid: DataFrame, fused: DataFrame) -> DataFrame:
    """Index rows of valid products that have a fused vector."""
    return valid.join(fused.select("product_id", "embedding"), "product_id", "inner").select(
        "product_id", "merchant", "name", "price", "currency", "url",
        text_representation(F.col("name"), F.col("description")).alias("text_repr"), "embedding")


def build_catalogue_index(valid: DataFrame, fused: DataFrame, existing: DataFrame | None = None,
                          force: bool = False) -> DataFrame:
    """The index after one run: existing rows plus candidates not yet indexed.

    With ``force`` the index is rebuilt from all candidates. Running twice
    adds nothing because indexed ids are skipped.
    """
    candidates = index_rows(valid, fused)
    if existing is None or force:
        return candidates
    return existing.select(*INDEX_COLUMNS).unionByName(not_indexed(candidates, existing))


def not_indexed(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Candidate rows whose product the index does not hold yet."""
    return candidates.join(index.select("product_id"), "product_id", "left_anti")


def first_image(images: DataFrame) -> DataFrame:
    return images.groupBy("product_id").agg(F.min("local_path").alias("first_image"))


def catalogue_page(index: DataFrame, images: DataFrame, merchant: str | None = None, offset: int = 0,
                   limit: int = 20) -> DataFrame:
    """One page of the index in (merchant, product_id) order with the filtered total."""
    if not 1 <= limit <= 100:
        raise ValueError("limit must lie in 1..100")
    rows = index if merchant is None else index.filter(F.col("merchant") == merchant)
    # Only the first offset + limit rows in order can be on the page: a
    # bounded top-n that each task pre-selects before the final merge.
    head = (rows.select("product_id", "merchant", "name", "price", "currency", "url")
            .orderBy("merchant", "product_id").limit(offset + limit))
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy("merchant", "product_id"))
                               .cast("long"))
    page = numbered.filter(F.col("position") > offset)
    total = rows.count()
    return (page.join(first_image(images), "product_id", "left").withColumn("total", F.lit(total).cast("long"))
            .select("position", "product_id", "merchant", "name", "price", "currency", "url", "first_image",
                    "total"))


def product_detail(requested: DataFrame, index: DataFrame, products: DataFrame, images: DataFrame) -> DataFrame:
    """Catalogue fields, description and all image paths of each requested product."""
    ids = requested.select("product_id").distinct()
    paths = images.groupBy("product_id").agg(F.array_sort(F.collect_list("local_path")).alias("images"))
    base = index.join(ids, "product_id", "left_semi").select("product_id", "merchant", "name", "price", "currency",
                                                              "url")
    return (base.join(products.select("product_id", "description"), "product_id", "left")
            .join(paths, "product_id", "left")
            .select("product_id", "merchant", "name", "description", "price", "currency", "url",
                    F.coalesce(F.col("images"), F.array().cast("array<string>")).alias("images")))


def catalogue_completeness(products: DataFrame) -> DataFrame:
    """Products per merchant and how many lack a name, description or price."""
    return products.groupBy("merchant").agg(
        F.count("*").alias("products"),
        F.count_if(is_blank("name")).alias("missing_name"),
        F.count_if(is_blank("description")).alias("missing_description"),
        F.count_if(is_blank("price")).alias("missing_price"))


def image_counts(products: DataFrame, images: DataFrame) -> DataFrame:
    counts = images.groupBy("product_id").agg(F.count("*").alias("num_images"))
    return products.join(counts, "product_id", "left").fillna({"num_images": 0})


def image_statistics(products: DataFrame, images: DataFrame) -> DataFrame:
    """Per merchant: products, products without images, mean and max images."""
    per = image_counts(products, images)
    return per.groupBy("merchant").agg(
        F.countDistinct("product_id").alias("products"),
        F.count_if(F.col("num_images") == 0).alias("products_with_zero_images"),
        F.avg("num_images").alias("avg_images_per_product"),
        F.max("num_images").cast("long").alias("max_images_per_product"))


def products_most_images(products: DataFrame, images: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with most images, ties by product id."""
    per = image_counts(products, images).withColumn("_all", F.lit(1))
    best = top_k_per_group(per, ["_all"], [F.col("num_images").desc(), F.col("product_id")], n)
    return best.select(F.col("rank").cast("int"), "merchant", "product_id", "name", "price", "currency", "url",
                       F.col("num_images").cast("long"))


def merchant_sample(products: DataFrame, images: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """``n`` products per merchant drawn uniformly by a seeded hash order.

    The hash of (seed, product_id) is a fixed pseudo-random permutation, so the
    sample is the same under any partitioning; Spark keeps only the first
    ``n`` per merchant in each task before shuffling.
    """
    order = F.xxhash64(F.lit(seed), F.col("product_id"))
    picked = top_k_per_group(products.withColumn("_h", order), ["merchant"], [F.col("_h"), F.col("product_id")], n)
    first_by_url = images.groupBy("product_id").agg(
        F.min_by("local_path", "image_url").alias("first_image_path"), F.count("*").alias("num_images"))
    return (picked.join(first_by_url, "product_id", "left").fillna({"num_images": 0})
            .select("merchant", "product_id", "name", "price", "currency", "url", "first_image_path",
                    F.col("num_images").cast("long")))


def _category_map() -> Column:
    return F.create_map(*[x for m, words in CATEGORY_LISTS.items() for x in (F.lit(m), F.array(*map(F.lit, words)))])


def url_slug_word(url: Column) -> Column:
    """First '-'-separated word, lower-cased, of the last path segment other than 'p' and numeric ids."""
    clean = url_without_query(url)
    path = F.when(clean.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"),
                  F.regexp_extract(clean, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(.*)$", 1)).otherwise(clean)
    segments = F.filter(F.split(path, "/"), lambda s: (s != "") & (s != "p") & ~s.rlike("^[0-9]+$"))
    last = F.try_element_at(segments, F.lit(-1))
    return F.when(F.size(segments) > 0, F.lower(F.split_part(last, F.lit("-"), F.lit(1))))


def product_category(products: DataFrame) -> DataFrame:
    """Category from the URL slug, else the first list word found in the name."""
    words = F.coalesce(F.try_element_at(_category_map(), F.col("merchant")), F.array().cast("array<string>"))
    slug = url_slug_word(F.col("url"))
    from_slug = F.when(F.array_contains(words, slug), slug)
    lowered = F.lower(F.col("name"))
    from_name = F.try_element_at(F.filter(words, lambda w: lowered.contains(w)), F.lit(1))
    category = F.coalesce(from_slug, from_name)
    source = F.when(from_slug.isNotNull(), "slug").when(from_name.isNotNull(), "name")
    return products.select("product_id", "merchant", category.alias("category"), source.alias("source"))


def category_coverage(index: DataFrame, categories: DataFrame) -> DataFrame:
    """Categorised share of indexed products per merchant and overall ('all')."""
    joined = index.select("product_id", "merchant").join(categories.select("product_id", "category"),
                                                         "product_id", "left")
    per = joined.groupBy("merchant").agg(F.count("*").alias("n_products"),
                                         F.count("category").alias("n_categorised"))
    total = joined.agg(F.lit("all").alias("merchant"), F.count("*").alias("n_products"),
                       F.count("category").alias("n_categorised"))
    both = per.unionByName(total)
    return both.select("merchant", "n_products", "n_categorised",
                       F.when(F.col("n_products") > 0, F.col("n_categorised") / F.col("n_products"))
                       .alias("coverage"))


def relevance_sets(index: DataFrame, categories: DataFrame) -> DataFrame:
    """Relevant products per query: same merchant and category, else same merchant.

    Pairs grow with the square of a merchant's (or category's) size, which is
    inherent to this definition; they are produced by equi-joins on the
    grouping key so Spark can split hot keys.
    """
    items = index.select("product_id", "merchant").join(categories.select("product_id", "category"),
                                                        "product_id", "left")
    q = items.select(F.col("product_id").alias("query_id"), F.col("merchant"), F.col("category").alias("qcat"))
    c = items.select("product_id", "merchant", "category")
    by_cat = (q.filter(F.col("qcat").isNotNull())
              .join(c.withColumnRenamed("category", "qcat"), ["merchant", "qcat"])
              .filter(F.col("product_id") != F.col("query_id"))
              .select("query_id", "product_id", F.lit("category").alias("basis")))
    by_merchant = (q.filter(F.col("qcat").isNull()).join(c, "merchant")
                   .filter(F.col("product_id") != F.col("query_id"))
                   .select("query_id", "product_id", F.lit("merchant").alias("basis")))
    return by_cat.unionByName(by_merchant)


def relevance_rule(index: DataFrame, categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(items with merchant and category, relevant count per query) for rule-based relevance.

    A product is relevant to a query when it is another product of the same
    merchant and, if the query has a category, of the same category. The
    counts come from group sizes, so no pair is materialised.
    """
    items = index.select("product_id", "merchant").join(categories.select("product_id", "category"),
                                                        "product_id", "left")
    by_cat = items.filter(F.col("category").isNotNull()).groupBy("merchant", "category").agg(
        F.count("*").alias("_n_cat"))
    by_merchant = items.groupBy("merchant").agg(F.count("*").alias("_n_merchant"))
    counts = (items.join(by_cat, ["merchant", "category"], "left").join(by_merchant, "merchant")
              .select(F.col("product_id").alias("query_id"),
                      (F.when(F.col("category").isNotNull(), F.col("_n_cat")).otherwise(F.col("_n_merchant")) - 1)
                      .alias("n_rel")))
    return items, counts.filter(F.col("n_rel") > 0)


def mark_relevant(lists: DataFrame, items: DataFrame) -> DataFrame:
    """Flag each (query_id, rank, product_id) list row with ``_hit`` by the relevance rule."""
    q = items.select(F.col("product_id").alias("query_id"), F.col("merchant").alias("_qm"),
                     F.col("category").alias("_qc"))
    i = items.select("product_id", F.col("merchant").alias("_im"), F.col("category").alias("_ic"))
    hit = ((F.col("_qm") == F.col("_im")) & (F.col("query_id") != F.col("product_id"))
           & (F.col("_qc").isNull() | (F.col("_qc") == F.col("_ic"))))
    return (lists.join(q, "query_id").join(i, "product_id")
            .select("query_id", "rank", "product_id", F.when(hit, 1).otherwise(0).alias("_hit")))


def merchant_counts(stores: DataFrame, products: DataFrame) -> DataFrame:
    s = stores.groupBy("merchant").agg(F.count("*").alias("stores"))
    p = products.groupBy("merchant").agg(F.count("*").alias("products"))
    return s.join(p, "merchant", "full").fillna({"stores": 0, "products": 0}).select("merchant", "stores",
                                                                                      "products")

