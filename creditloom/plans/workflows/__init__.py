"""Multi-step workflows in which downstream jobs read the saved outputs of upstream jobs."""
