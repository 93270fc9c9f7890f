"""Reports over the star schema: each a DataFrame function planned by Catalyst."""
