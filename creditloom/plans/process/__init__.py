"""Lending process monitoring from the event log: funnel, wait times, backlog and errors."""
