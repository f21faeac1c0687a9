"""Property listing analysis: time on market by flat characteristics, region and season."""
