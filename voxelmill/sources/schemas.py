"""The fixed schemas of the input tables."""

from voxelmill.functions.geometry import BOX_SCHEMA

SCHEMAS = {
    "dataset_files": "file_path string, file_text string, modified_at timestamp_ntz",
    "case_files": """
        file_id bigint, case_id bigint, dataset_name string, modified_at timestamp_ntz, file_bytes binary""",
    "case_tiles": f"""
        case_id bigint, dataset_name string, {BOX_SCHEMA}, channels int, intensity array<float>,
        seg array<int>""",
    "training_runs": """
        run_id bigint, dataset_ref string, plans_name string, configuration string, fold string,
        num_epochs int, save_every int, num_gpus int, num_nodes int, device string, use_compressed boolean,
        save_probabilities boolean, disable_checkpointing boolean, continue_training boolean,
        validation_only boolean, val_best boolean, pretrained_tag string, submitted_at timestamp_ntz""",
    "step_outputs": """
        run_id bigint, attempt int, epoch int, phase string, worker int, batch_no int, loss double,
        tp_hard array<bigint>, fp_hard array<bigint>, fn_hard array<bigint>, started_at timestamp_ntz,
        ended_at timestamp_ntz, logged_at timestamp_ntz""",
    "metric_log": """
        entry_id bigint, run_id bigint, epoch int, metric string, class_no int, metric_value double,
        logged_at timestamp_ntz""",
    "checkpoint_saves": """
        checkpoint_id bigint, run_id bigint, tag string, epoch int, step bigint, architecture string,
        param_count int, saved_at timestamp_ntz""",
    "checkpoint_params": "checkpoint_id bigint, param_no int, weight float, m float, v float",
    "worker_gradients": "run_id bigint, step bigint, worker int, micro_batch int, param_no int, grad float",
    "val_patches": """
        run_id bigint, epoch int, worker int, batch_no int, slot int, case_id bigint, heads int,
        seg array<int>, scores array<float>""",
    "window_scores": f"run_id bigint, case_id bigint, {BOX_SCHEMA}, heads int, scores array<float>",
    "predicted_tiles": f"run_id bigint, tag string, case_id bigint, {BOX_SCHEMA}, pred array<int>",
    "network_saves": """
        network_id bigint, dataset_name string, plans_name string, configuration string, tag string, width int,
        saved_at timestamp_ntz""",
    "network_layers": "network_id bigint, layer int, kernel array<float>, bias array<float>",
}
