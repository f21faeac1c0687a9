"""A dashboard of recorded conference talks: volumes, formats, topics and speakers."""
