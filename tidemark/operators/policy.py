"""Which tables belong to an environment and must never be overwritten."""

from __future__ import annotations

# Prefix of the CMS's system tables.
SYSTEM_PREFIX = "sys_"

# Tables a content migration leaves to the target (14 names, without prefix).
CONTENT_PROTECTED = (
    "access", "activity", "dashboards", "flows", "notifications", "operations", "panels",
    "permissions", "presets", "roles", "sessions", "settings", "users", "webhooks",
)

# Tables a full migration additionally leaves to the target (13 more, 27 in all).
FULL_ONLY_PROTECTED = (
    "collections", "comments", "extensions", "fields", "files", "folders", "migrations",
    "policies", "relations", "revisions", "shares", "translations", "versions",
)

# The one protected table whose rows are still scrubbed of user references.
SCRUBBED_SYSTEM_TABLE = "roles"

# Columns that point at the environment's own users.
USER_REF_COLUMNS = ("user_created", "user_updated")


def protected_names(mode: str, prefix: str = SYSTEM_PREFIX) -> tuple[str, ...]:
    """The protected table names of a mode, with prefix."""
    if mode == "content":
        names = CONTENT_PROTECTED
    elif mode == "full":
        names = CONTENT_PROTECTED + FULL_ONLY_PROTECTED
    else:
        raise ValueError(f"no protection list for mode {mode!r}")
    return tuple(sorted(prefix + n for n in names))


def system_tables(prefix: str = SYSTEM_PREFIX) -> tuple[str, ...]:
    """Every environment has these 27 system tables."""
    return protected_names("full", prefix)


def scrub_exempt(prefix: str = SYSTEM_PREFIX) -> tuple[str, ...]:
    """Collections never scrubbed: the full list without roles."""
    return tuple(n for n in protected_names("full", prefix) if n != prefix + SCRUBBED_SYSTEM_TABLE)
