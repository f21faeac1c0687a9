"""Result tables that are updated incrementally as event files arrive."""
