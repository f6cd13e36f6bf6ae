"""Models for imputing missing inputs and analyzing provider profiles."""
