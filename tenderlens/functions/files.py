"""Column expressions that derive file order, dataset and status from file names and lake paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LAKE_PREFIX = "raw/portal"


def is_delta(src: Column) -> Column:
    """Check whether the file name starts with a digit, using a range predicate to allow pruning."""
    return (src >= "0") & (src < ":")


def file_order(src: Column) -> Column:
    """Build a sort key for applying files: non-deltas first, then deltas, each sorted by name."""
    return F.concat(F.when(is_delta(src), "1").otherwise("0"), src)


def src_from_file_order(sort_key: Column) -> Column:
    """Extract the file name from a `file_order` sort key."""
    return F.substr(sort_key, F.lit(2))


def path_segment(path: Column, index_from_end: int) -> Column:
    """Return the nth segment from the end of a path or URL, or an empty string if out of range."""
    return F.split_part(path, F.lit("/"), F.lit(-index_from_end))


def dataset_of(path: Column) -> Column:
    """Return the dataset name, taken from the file's parent directory."""
    return path_segment(path, 2)


def src_of_path(path: Column) -> Column:
    """Return the archive's base name without the extension."""
    return F.regexp_replace(path_segment(path, 1), r"\.zip\z", "")


def lake_path(dataset: Column, file_name: Column) -> Column:
    """Build the lake path for a file in a dataset."""
    return F.concat_ws("/", F.lit(LAKE_PREFIX), dataset, file_name)


def is_archive(path: Column) -> Column:
    """Check whether the path or URL has a `.zip` extension."""
    return path.endswith(".zip")


def is_partial_download(path: Column) -> Column:
    """Check whether the file is an incomplete download."""
    return path.endswith(".part")


def content_hash(content: Column) -> Column:
    """Compute the SHA-256 hash as lowercase hex, matching the manifest format."""
    return F.sha2(content, 256)
