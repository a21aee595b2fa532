"""Plans: operators composed into the jobs a data team runs."""
