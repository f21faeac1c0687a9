"""Analysis of a city's catering market: venue categories, chains, seats, ratings and prices."""
