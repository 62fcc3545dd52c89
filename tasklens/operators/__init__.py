"""DataFrame -> DataFrame operators over task logs, grouped per person."""
