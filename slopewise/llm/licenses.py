"""License detection for each file in a set of repositories.

License files and notices in other files are matched against templates by cosine similarity of sparse TF-IDF vectors.
A file without a notice inherits from the nearest enclosing folder that has a license file, found by a join on paths.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    split,
    struct,
    try_element_at,
)

from slopewise.llm.arrays import map_slices, to_python_strings
from slopewise.llm.frames import as_text, build_lookup_table, normalize_id
from slopewise.llm.license_texts import TEMPLATES
from slopewise.llm.notices import MIN_SIMILARITY, UNRECOGNISED, TemplateIndex
from slopewise.sources.workspace import materialize

# Matches license file names such as LICENSE, COPYING.LESSER and LICENSE-MIT.txt, but not source files.
_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[sc]e|copying)(-[a-z]+(-[0-9.]*[0-9])?)?(\.(txt|md|rst|lesser|lib))?$"


def scan_licenses(
    files: DataFrame,
    id_column: str = "doc_id",
    repository_column: str = "repository",
    path_column: str = "path",
    text_column: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row `(doc_id, repository, path, license, similarity, origin, license_path)` per input row.

    `templates` are `(identifier, text)` pairs. `origin` is `license_file`, `notice` or `inherited`, and `license_path`
    is the file the license came from; all four result columns are null if no license applies. A license file or
    declaration that matches no template is `NOASSERTION` and still overrides ancestor licenses. Multiple notices in a
    file are combined with `AND`. If a folder has several license files, the one with the highest similarity is used,
    with ties broken by path.

    Notices are detected anywhere in a text of any length; a null or empty text has none. A file with a null repository
    or path neither inherits nor propagates a license. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input gives an empty result.
    """
    if not templates:
        raise ValueError("At least one template is needed.")
    match_batches = partial(
        map, partial(_match_licenses, TemplateIndex(templates, min_similarity))
    )
    path_segments = F.filter(
        split(as_text(path_column), "/"), lambda segment: ~segment.isin("", ".")
    )
    is_license_file = try_element_at(path_segments, lit(-1)).rlike(
        _LICENSE_FILE_PATTERN
    )
    match = map_slices(
        struct("text", "is_license_file"),
        match_batches,
        "struct<license: string, similarity: double>",
    )
    string_cols = map(as_text, (repository_column, path_column, text_column))
    matched_df = materialize(
        files.select(
            normalize_id(files, id_column), *string_cols, path_segments, is_license_file
        )
        .toDF("doc_id", "repository", "path", "text", "steps", "is_license_file")
        .withColumn("match", match)
        .withColumn(
            "folder",
            expr("array_join(slice(steps, 1, greatest(size(steps) - 1, 0)), '/')"),
        )
        .drop("text", "steps")
    )
    direct_license_expr = f"""CASE WHEN is_license_file OR match.license IS NOT NULL THEN struct(
                  coalesce(match.license, '{UNRECOGNISED}') AS license, match.similarity AS similarity,
                  if(is_license_file, 'license_file', 'notice') AS origin, path AS license_path) END"""
    detections = matched_df.withColumn("own", expr(direct_license_expr))
    effective_license = coalesce(
        "own", col("above").withField("origin", lit("inherited"))
    )
    joined_df = detections.join(
        _resolve_folder_licenses(detections), ["repository", "folder"], "left"
    )
    return joined_df.withColumn("finding", effective_license).select(
        "doc_id", "repository", "path", "finding.*"
    )


def _resolve_folder_licenses(detections: DataFrame) -> DataFrame:
    """Map each folder that contains a file to `above`, the match for its own or its nearest ancestor's license file."""
    declared_licenses = build_lookup_table(
        detections.filter("is_license_file").withColumnRenamed("folder", "ancestor"),
        ["repository", "ancestor"],
        expr(
            "min_by(own, struct(-coalesce(own.similarity, 0), path, own.license)) AS declared"
        ),
    )
    ancestors = "transform(sequence(0, size(split(folder, '/'))), depth -> substring_index(folder, '/', depth))"
    folders = detections.select("repository", "folder").dropna().distinct()
    candidates = folders.selectExpr("*", f"explode({ancestors}) AS ancestor").join(
        declared_licenses, ["repository", "ancestor"]
    )
    return build_lookup_table(
        candidates,
        ["repository", "folder"],
        expr("max_by(declared, length(ancestor)) AS above"),
    )


def _match_licenses(index: TemplateIndex, files: pa.StructArray) -> pa.Array:
    texts, is_license_file = files.flatten()
    matches = [
        index.recognise(text, bool(is_license))
        for text, is_license in zip(
            to_python_strings(texts), is_license_file.to_pylist()
        )
    ]
    return pa.array(
        matches, pa.struct({"license": pa.string(), "similarity": pa.float64()})
    )
