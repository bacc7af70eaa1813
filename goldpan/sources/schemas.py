"""Explicit schemas for all inputs. Schema inference is never used."""

# Marks an unanswered question in a survey file.
NO_ANSWER = "NA"

# The 129 fields of a survey file, in file order.
SURVEY_FIELDS = """
    respondent hobby open_source country student employment formal_education undergrad_major company_size dev_type
    years_coding years_coding_prof job_satisfaction career_satisfaction hope_five_years job_search_status last_new_job
    assess_job1 assess_job2 assess_job3 assess_job4 assess_job5 assess_job6 assess_job7 assess_job8 assess_job9
    assess_job10 assess_benefits1 assess_benefits2 assess_benefits3 assess_benefits4 assess_benefits5 assess_benefits6
    assess_benefits7 assess_benefits8 assess_benefits9 assess_benefits10 assess_benefits11 job_contact_priorities1
    job_contact_priorities2 job_contact_priorities3 job_contact_priorities4 job_contact_priorities5
    job_email_priorities1 job_email_priorities2 job_email_priorities3 job_email_priorities4 job_email_priorities5
    job_email_priorities6 job_email_priorities7 update_cv currency salary salary_type converted_salary currency_symbol
    communication_tools time_fully_productive education_types self_taught_types time_after_bootcamp hackathon_reasons
    agree_disagree1 agree_disagree2 agree_disagree3 language_worked_with language_desire_next_year database_worked_with
    database_desire_next_year platform_worked_with platform_desire_next_year framework_worked_with
    framework_desire_next_year ide operating_system number_monitors methodology version_control check_in_code ad_blocker
    ad_blocker_disable ad_blocker_reasons ads_agree_disagree1 ads_agree_disagree2 ads_agree_disagree3 ads_actions
    ads_priorities1 ads_priorities2 ads_priorities3 ads_priorities4 ads_priorities5 ads_priorities6 ads_priorities7
    ai_dangerous ai_interesting ai_responsible ai_future ethics_choice ethics_report ethics_responsible
    ethical_implications site_recommend site_visit site_has_account site_activity site_jobs site_profile
    site_jobs_recommend site_consider_member hypothetical_tools1 hypothetical_tools2 hypothetical_tools3
    hypothetical_tools4 hypothetical_tools5 wake_time hours_computer hours_outside skip_meals ergonomic_devices exercise
    gender orientation education_parents ethnicity age dependents military survey_too_long survey_easy
""".split()

SURVEY_SCHEMA = ", ".join(f"{field} string" for field in SURVEY_FIELDS)
RATING_SCHEMA = "user_id string, item_id string, rating string"
BASKET_SCHEMA = "basket_id string, item string"
CORPUS_SCHEMA = "doc_id bigint, text string"

# Feed timestamps use timestamp_ntz, so calendar days do not depend on the session time zone.
TABLE_SCHEMAS = {
    "survey_responses": SURVEY_SCHEMA.replace("respondent string", "respondent bigint"),
    "survey_questions": "column_name string, field_no bigint, question_text string",
    "ratings_train": RATING_SCHEMA,
    "ratings_test": RATING_SCHEMA,
    "rating_feed": f"event_id bigint, {RATING_SCHEMA}, rated_at timestamp_ntz, logged_at timestamp_ntz",
    "basket_pairs": BASKET_SCHEMA,
    "watched_itemsets": "set_id bigint, members array<string>",
    "review_texts": CORPUS_SCHEMA,
    "review_feed": f"event_id bigint, {CORPUS_SCHEMA}, posted_at timestamp_ntz, logged_at timestamp_ntz",
    "documents": CORPUS_SCHEMA,
    "upload_lines": "file_name string, line_no bigint, dataset string, raw_line string",
}
