"""File system access for executor tasks, where Python cannot use Spark's Hadoop classes."""

from pyarrow import fs

from wakeline.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_location(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, _, rest = qualified_path.partition(":")
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest.lstrip("/"))
    )
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{path}"
    arrow_fs, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return arrow_fs, f"{root.rstrip('/')}/{path}"
