"""Predict categories for uncategorized products from their descriptions."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    right,
    transform,
    upper,
    when,
    xxhash64,
)

from caskline.operators.picking import value_at_max_weight
from caskline.session import materialize

# Products whose item number ends in one of these digits are held out as the test set.
TEST_SPLIT_DIGITS = ("0", "5")
# L2 regularization strength, before dividing by the number of training products.
_REGULARIZATION = 0.5
WORD_BUCKETS = 1 << 18


def predict_categories(sales: DataFrame, word_buckets: int = WORD_BUCKETS) -> DataFrame:
    """Return the known category, ``item_role`` and ``predicted_category`` of each product with a description.

    The role is ``train``, ``test`` or, if the category is unknown, ``unlabelled``. A logistic regression is
    fitted on the training set only; if that is empty, predictions are null. Tokens are hashed into
    ``word_buckets`` features, so none are dropped however large the vocabulary is.
    """
    products = materialize(_get_product_attributes(sales), "products")
    buckets = transform(
        _words(col("item_description")),
        lambda word: pmod(xxhash64(word), lit(word_buckets)),
    )
    tokenized = products.withColumn("buckets", buckets.cast("array<string>"))
    training = tokenized.filter("item_role = 'train'")
    num_examples = training.count()
    if not num_examples:
        return products.withColumn("predicted_category", lit(None).cast("string"))
    stages = [
        StringIndexer(
            inputCol="known_category", outputCol="label", stringOrderType="alphabetAsc"
        ),
        # CountVectorizer drops only the unused hash buckets, which keeps the model small for a small catalogue.
        CountVectorizer(
            inputCol="buckets",
            outputCol="features",
            binary=True,
            vocabSize=word_buckets,
        ),
        LogisticRegression(
            family="multinomial",
            regParam=_REGULARIZATION / num_examples,
            standardization=False,
            maxIter=30,
        ),
    ]
    model = Pipeline(stages=stages).fit(training)
    indexer, vectorizer, classifier = model.stages
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=indexer.labelsArray[0],
    )
    return label_decoder.transform(
        classifier.transform(vectorizer.transform(tokenized))
    ).select(*products.columns, "predicted_category")


def _get_product_attributes(sales: DataFrame) -> DataFrame:
    """Return each product's most frequent description and category, using a single scan."""
    value_counts = (
        sales.filter(col("item_number").isNotNull())
        .groupingSets(
            [["item_number", "item_description"], ["item_number", "category_name"]],
            "item_number",
            "item_description",
            "category_name",
        )
        .count()
    )
    products = value_counts.groupBy("item_number").agg(
        value_at_max_weight("item_description", "count").alias("item_description"),
        value_at_max_weight("category_name", "count").alias("known_category"),
    )
    role = (
        when(col("known_category").isNull(), "unlabelled")
        .when(right("item_number", lit(1)).isin(*TEST_SPLIT_DIGITS), "test")
        .otherwise("train")
    )
    return products.filter(col("item_description").isNotNull()).withColumn(
        "item_role", role
    )


def _words(description: Column) -> Column:
    """Split a description into distinct case-folded tokens, plus an empty token so every product has a feature.

    Lowercasing before uppercasing also normalizes letters with two uppercase forms, such as the German sharp s.
    """
    tokens = regexp_extract_all(
        upper(lower(description)), lit(r"[\p{L}\p{M}]+|\p{N}+"), 0
    )
    return array_append(array_distinct(tokens), "")
