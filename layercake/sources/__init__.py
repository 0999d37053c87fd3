"""Landing-zone sources: listing, discovery and readers for each file format."""

from layercake.sources.landing import LandingZone

__all__ = ["LandingZone"]
