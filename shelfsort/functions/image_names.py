"""Image file names: parse ids out of them and build them from ids.

Catalog images are named ``image_{imageid}_product_{productid}.jpg`` and live
in one folder per side of the catalog (``image_train``, ``image_test``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """The part of a path after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def folder_name(path: Column | str) -> Column:
    """The name of the folder that holds the file."""
    return F.substring_index(F.substring_index(_col(path), "/", -2), "/", 1)


def _parts(path: Column | str) -> Column:
    return F.split(F.replace(file_name(path), F.lit(".jpg"), F.lit("")), "_")


def parsed_imageid(path: Column | str) -> Column:
    """Part 1 of the name split on '_' (after removing '.jpg'), as an integer;
    null unless the name has at least 4 parts and parts 1 and 3 are integers."""
    parts = _parts(path)
    image = F.get(parts, 1).try_cast("bigint")
    product = F.get(parts, 3).try_cast("bigint")
    ok = (F.size(parts) >= 4) & image.isNotNull() & product.isNotNull()
    return F.when(ok, image)


def parsed_productid(path: Column | str) -> Column:
    """Part 3 of the name, under the same rule as ``parsed_imageid``."""
    parts = _parts(path)
    image = F.get(parts, 1).try_cast("bigint")
    product = F.get(parts, 3).try_cast("bigint")
    ok = (F.size(parts) >= 4) & image.isNotNull() & product.isNotNull()
    return F.when(ok, product)


def image_path(folder: str | Column, imageid: Column | str, productid: Column | str) -> Column:
    """``{folder}/image_{imageid}_product_{productid}.jpg``."""
    folder_col = folder if isinstance(folder, Column) else F.lit(folder)
    return F.format_string("%s/image_%d_product_%d.jpg", folder_col,
                           _col(imageid), _col(productid))


def image_key(productid: Column | str, imageid: Column | str) -> Column:
    """``{productid}_{imageid}``, the key used in split file names."""
    return F.concat_ws("_", _col(productid).cast("string"), _col(imageid).cast("string"))


def file_handle(origin: Column | str, path: Column | str) -> Column:
    """Stable handle of a stored image: hex SHA-256 of origin/file name."""
    return F.sha2(F.concat_ws("/", _col(origin), file_name(path)), 256)
