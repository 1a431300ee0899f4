"""Text embeddings for search documents with Spark ML feature transformers.

Tokens (Unicode letter and digit runs, lower-cased) are hashed into a fixed number of
dimensions, weighted by inverse document frequency and scaled to unit length.  Every step is a
distributed Spark ML stage; fitting the IDF weights is one aggregation over the documents.  The
documents are read for the fit and again for the result, so they are saved before both.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import checkpoint_root

DIMENSIONS = 256


def embed_text(docs: DataFrame, text_col: str = "text_index", dimensions: int = DIMENSIONS) -> DataFrame:
    """Add ``embedding`` (array<float>, unit length or all zeros for text without tokens)."""
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+",
                       gaps=True, toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dimensions),
        IDF(inputCol="_tf", outputCol="_tfidf"),
        Normalizer(inputCol="_tfidf", outputCol="_unit", p=2.0),
    ])
    checkpoint_root(docs.sparkSession)
    filled = docs.withColumn(text_col, F.coalesce(F.col(text_col), F.lit(""))).checkpoint()
    model = pipeline.fit(filled)
    out = model.transform(filled)
    return out.withColumn("embedding", vector_to_array("_unit", "float32")).drop(
        "_tokens", "_tf", "_tfidf", "_unit")
