"""Rental-market analytics on Spark, from source workbooks to rankings and rent forecasts."""

from rentlens.domain import DEFAULT_EDITION, Edition
from rentlens.session import build_session

__all__ = ["DEFAULT_EDITION", "Edition", "build_session"]
