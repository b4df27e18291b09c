"""Graph analysis of credit exposure across linked accounts and rolled-over loans."""
