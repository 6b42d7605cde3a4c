"""Intermediate tables in the cluster's shared folder."""

from farelake.session import stored

__all__ = ["stored"]
