"""Validate and extract content from API responses with status_code, content_type and body columns."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions import documents
from tidemill.functions.values import is_true

ERROR_EXCERPT_LENGTH = 200


def check_status(
    responses: DataFrame, expected_statuses: Collection[int] = (200,)
) -> DataFrame:
    """Add ``passed`` and, for status codes >= 400, ``error_detail``: the JSON error field or a text excerpt."""
    error_body = F.when(
        (F.col("status_code") >= 400) & (F.col("body") != ""), F.col("body")
    )
    document = F.col("_document")
    text_excerpt = F.when(
        document.isNull(), F.left(error_body, F.lit(ERROR_EXCERPT_LENGTH))
    )
    result_cols = {
        "passed": is_true(F.col("status_code").isin(*expected_statuses)),
        "error_detail": text_excerpt.otherwise(
            documents.string_at(document, "$.error")
        ),
    }
    return (
        responses.withColumn("_document", documents.parse_json(error_body))
        .withColumns(result_cols)
        .drop("_document")
    )


@dataclass(frozen=True)
class PatternCheck:
    """Passes if a Java regular expression matches anywhere in the body."""

    pattern: str

    def passes(self, body: Column, document: Column) -> Column:
        return body.rlike(self.pattern)


@dataclass(frozen=True)
class PathCheck:
    """Passes if the body is a JSON object and any value at ``path`` equals ``expected``.

    ``[*]`` in the path matches any array element. If ``expected`` is None, any value passes, including JSON null.
    """

    path: str
    expected: documents.JsonScalar | None = None

    def passes(self, body: Column, document: Column) -> Column:
        array_path, wildcard, element_path = self.path.partition("[*]")
        if wildcard:
            element_check = PathCheck("$" + element_path, self.expected)
            return F.exists(
                documents.get_variant_array(document, array_path),
                lambda element: element_check.passes(body, element),
            )
        if self.expected is None:
            return documents.has_path(document, self.path)
        return documents.json_path_equals(document, self.path, self.expected)


def check_content(
    responses: DataFrame, checks: Mapping[str, PatternCheck | PathCheck]
) -> DataFrame:
    """Add one boolean column per named check, parsing each body only once."""
    result_cols = {
        name: is_true(check.passes(F.col("body"), F.col("_document")))
        for name, check in checks.items()
    }
    parsed_df = responses.withColumn(
        "_document", documents.parse_json_object(F.col("body"))
    )
    return parsed_df.withColumns(result_cols).drop("_document")


def extract_content(
    responses: DataFrame,
    path: str = "$",
    check: Callable[[Column], Column] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add ``kind``, plus ``selection`` (the variant at ``path``) for JSON responses or ``body_text`` for all others.

    ``check`` is a predicate on ``selection`` and may be a pandas UDF. Its result is stored in ``passed``. With
    ``strict``, a failed check fails the job instead.
    """
    document = F.when(
        documents.is_json_content_type(F.col("content_type")),
        documents.parse_json(F.col("body")),
    )
    is_json = F.col("_document").isNotNull()
    extracted_df = responses.withColumn("_document", document).withColumns(
        {
            "kind": F.when(is_json, "json").otherwise("text"),
            "body_text": F.when(~is_json, F.col("body")),
            "selection": documents.get_variant(F.col("_document"), path),
        }
    )
    passes_check = is_true(check(F.col("selection"))) if check else F.lit(True)
    checked_df = extracted_df.withColumn("passed", F.when(is_json, passes_check)).drop(
        "_document"
    )
    if not strict:
        return checked_df
    # Apply the assertion as a filter so that column pruning cannot remove it from the plan.
    return checked_df.where(
        F.assert_true(
            ~F.col("passed").eqNullSafe(False), "a reply failed its check"
        ).isNull()
    )
