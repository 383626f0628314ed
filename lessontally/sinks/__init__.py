"""Writers for report files, persisted tables and the email outbox. Each is safe to retry."""
