"""Credit feature builders, reports and model jobs built on the generic operators."""
