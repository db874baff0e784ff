"""Exchange rates and currency conversion using latest, as-of and cross rates."""
