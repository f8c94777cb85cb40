"""Team analytics over match events: flags, scorecards and team profiles."""
